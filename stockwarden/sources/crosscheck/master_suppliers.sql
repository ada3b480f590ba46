SELECT DISTINCT ON (supplier_id) *,
       try_cast(regexp_extract(lead_time_days,
           '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS lead_days
FROM (SELECT nullif(COLUMNS(*), '') FROM suppliers)
ORDER BY ALL DESC NULLS LAST
