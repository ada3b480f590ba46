SELECT row_number() OVER (ORDER BY units_below_threshold DESC, store_id, product_id, event_date,
                                   reorder_quantity NULLS LAST)::INT AS priority, *
FROM {products_below_reorder_threshold}
QUALIFY priority <= 100
