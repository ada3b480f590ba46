WITH demand AS (
    SELECT store_id, product_id, count(sold) >= 14 AS is_known,
           avg(sold) AS daily_demand, var_samp(sold) AS unrest
    FROM (SELECT *, CASE WHEN NOT stockout_flag THEN units_sold END AS sold FROM {passed_inventory})
    WHERE DATE '2024-06-30' - event_date BETWEEN 0 AND 90
    GROUP BY ALL
), waits AS (
    SELECT po_id, supplier_id, min(received_date) - any_value(order_date) AS days
    FROM {current_orders} JOIN {order_receipts} USING (po_id)
    WHERE received_date <= DATE '2024-06-30'
    GROUP BY ALL
), lead_times AS (
    SELECT supplier_id, avg(days) AS lead_days, coalesce(var_samp(days), 0) AS lead_variance
    FROM waits WHERE days >= 0 GROUP BY ALL
)
SELECT store_id, product_id, supplier_id, daily_demand, lead_days,
       if(is_known, 1.645 * sqrt(lead_days * unrest + daily_demand ** 2 * lead_variance), NULL)
           AS safety_stock,
       daily_demand * lead_days + safety_stock AS suggested_level,
       level AS reorder_level,
       suggested_level - level AS level_gap,
       CASE WHEN NOT is_known THEN 'too_few_days_in_stock'
            WHEN lead_days IS NULL THEN 'no_known_lead_time' END AS no_suggestion_reason
FROM demand JOIN {master_products} USING (product_id) LEFT JOIN lead_times USING (supplier_id)
