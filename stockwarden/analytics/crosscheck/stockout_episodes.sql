WITH episodes AS (
    SELECT store_id, product_id, min(event_date) AS start_date, max(event_date) AS end_date,
           count(*)::INT AS stockout_days
    FROM (
        SELECT *, event_date - row_number() OVER (
                      PARTITION BY store_id, product_id ORDER BY event_date)::INT AS island
        FROM {passed_inventory}
        WHERE stockout_flag
    )
    GROUP BY store_id, product_id, island
)
SELECT episodes.*, next.stockout_flag IS FALSE AS recovered
FROM episodes
LEFT JOIN {passed_inventory} AS next ON next.store_id = episodes.store_id
    AND next.product_id = episodes.product_id AND next.event_date = end_date + 1
