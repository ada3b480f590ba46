SELECT DISTINCT * EXCLUDE (failure_reason, landed_at, landing_lag)
FROM {singly_judged_inventory}
WHERE landing_lag BETWEEN 0 AND 14 AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
