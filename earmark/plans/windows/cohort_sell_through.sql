-- uses: current_windows, window_matches
WITH aged AS (
    SELECT *, unnest([30, 60, 90, 180, 360]) AS age_days FROM current_windows WHERE held_qty > 0
), progress AS (
    SELECT *, least(held_qty, greatest(0, (
        SELECT sum(sold) FROM window_matches m WHERE m.order_guid = w.order_guid AND doc_date < start_date + age_days
    ))) AS progress
    FROM aged w
    WHERE start_date + age_days - 1 <= DATE '2025-06-30'
)
SELECT date_trunc('quarter', start_date)::DATE AS cohort_start, reason_code, age_days,
    count(*) AS commitment_count,
    count(*) FILTER (progress > 0) AS started_count,
    sum(held_qty)::DECIMAL(28, 3) AS held_qty,
    sum(progress)::DECIMAL(28, 3) AS sold_through_qty,
    sum(progress) / sum(held_qty) AS sell_through_share
FROM progress
GROUP BY ALL
