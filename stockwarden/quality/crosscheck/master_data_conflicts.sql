WITH entries AS (
    SELECT 'stores' AS table_name, store_id AS id, to_json(entry) AS entry
    FROM (SELECT nullif(COLUMNS(*), '') FROM stores) AS entry
    UNION ALL SELECT 'products', product_id, to_json(entry)
    FROM (SELECT nullif(COLUMNS(*), '') FROM products) AS entry
    UNION ALL SELECT 'suppliers', supplier_id, to_json(entry)
    FROM (SELECT nullif(COLUMNS(*), '') FROM suppliers) AS entry
), repeated AS (
    SELECT table_name, id, count(*) AS copies, list(DISTINCT entry) AS different
    FROM entries
    WHERE id IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT table_name, id, copies, len(different) AS versions,
       nullif(array_to_string(
           [name FOR name IN json_keys(different[1])
            IF list_unique([json_extract(entry, name) FOR entry IN different]) > 1], ','), '')
           AS conflicting_columns
FROM repeated
