-- uses: numbered_sales, window_matches
WITH claimed AS (
    SELECT *, (SELECT count(*) FROM window_matches m WHERE m.sale_no = s.sale_no) AS claims
    FROM numbered_sales s
    WHERE accepted AND material IS NOT NULL
)
SELECT material,
    sum(sold)::DECIMAL(28, 3) AS demand_qty,
    sum(if(claims >= 1, sold, 0))::DECIMAL(28, 3) AS covered_qty,
    sum(if(claims >= 2, sold, 0))::DECIMAL(28, 3) AS shared_qty,
    sum(sold * greatest(claims - 1, 0))::DECIMAL(28, 3) AS overcounted_qty,
    max(claims) AS max_claims,
    covered_qty / nullif(demand_qty, 0) AS covered_share
FROM claimed
GROUP BY material
