SELECT DISTINCT ON (product_id) * FROM {product_rows} ORDER BY ALL DESC NULLS LAST
