-- Every product row as text, with its reorder level and quantity also as numbers.
SELECT nullif(COLUMNS(*), ''),
       try_cast(regexp_extract(reorder_level,
           '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) + 0 AS level,
       try_cast(regexp_extract(reorder_quantity,
           '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) + 0 AS quantity
FROM products
