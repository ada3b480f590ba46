SELECT DISTINCT ON (shipment_id) landed_at, * EXCLUDE (landed_at)
FROM {passed_shipments}
ORDER BY ALL DESC NULLS LAST
