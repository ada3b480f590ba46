SELECT store_id, 'Store ' || store_id AS store_name, region, count(region) AS region_rows
FROM {normalize_inventory}
GROUP BY store_id, region
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY region_rows DESC, region) = 1
