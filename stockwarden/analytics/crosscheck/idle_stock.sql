WITH reports AS (
    SELECT *, max(event_date) FILTER (units_sold > 0) OVER (PARTITION BY store_id, product_id)
                  AS last_sale_date
    FROM {passed_inventory}
    WHERE event_date <= DATE '2024-06-30'
), idle AS (
    SELECT store_id, product_id, count(*) AS idle_days
    FROM reports
    WHERE units_sold = 0 AND inventory_on_hand > 0 AND coalesce(event_date > last_sale_date, true)
    GROUP BY ALL
), latest AS (
    SELECT DISTINCT ON (store_id, product_id) *
    FROM reports WHERE inventory_on_hand IS NOT NULL ORDER BY event_date DESC
)
SELECT store_id, product_id, last_sale_date, event_date AS last_report_date, idle_days,
       inventory_on_hand, inventory_on_hand * price AS stock_value,
       event_date < DATE '2024-06-16' AS is_stale
FROM latest JOIN idle USING (store_id, product_id)
WHERE idle_days >= 7 AND inventory_on_hand > 0
