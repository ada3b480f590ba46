SELECT DISTINCT ON (po_id) landed_at, * EXCLUDE (landed_at)
FROM {passed_orders}
ORDER BY ALL DESC NULLS LAST
