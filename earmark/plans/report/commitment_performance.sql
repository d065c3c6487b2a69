-- uses: ranked_commitments
SELECT order_guid, material, plant, sale_level_flag, start_date, end_date, months_active, total_expected_sale_qty,
    actual_sold_qty, missed_sale_qty, commit_sold_percent, performance_rank
FROM ranked_commitments
