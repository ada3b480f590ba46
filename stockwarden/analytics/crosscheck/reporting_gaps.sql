WITH gaps AS (
    SELECT store_id, product_id, event_date + 1 AS gap_start,
           lead(event_date) OVER (PARTITION BY store_id, product_id ORDER BY event_date) - 1
               AS gap_end
    FROM {passed_inventory}
    WHERE event_date <= DATE '2024-06-30'
    QUALIFY gap_start <= gap_end
)
SELECT gaps.*, (gap_end - gap_start + 1)::INT AS missing_days,
       count(DISTINCT sent.event_date)::INT AS quarantined_days
FROM gaps
LEFT JOIN {judged_inventory} AS sent ON sent.store_id = gaps.store_id
    AND sent.product_id = gaps.product_id AND sent.event_date BETWEEN gap_start AND gap_end
GROUP BY ALL
