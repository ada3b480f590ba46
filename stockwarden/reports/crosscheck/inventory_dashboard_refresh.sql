SELECT count(*) FILTER (stockout_flag) AS total_stockout_records,
       avg((stockout_flag IS TRUE)::INT) AS avg_stockout_rate,
       (SELECT count(DISTINCT product_id) FROM {products_below_reorder_threshold})
           AS products_requiring_replenishment,
       (SELECT avg(delay_days) FROM {passed_shipments}) AS avg_supplier_delay_days,
       (SELECT avg(if(delay_days > 0, 1, 0)) FROM {passed_shipments}) AS supplier_delay_rate
FROM {passed_inventory}
