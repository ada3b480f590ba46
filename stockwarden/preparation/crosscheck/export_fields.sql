SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
       [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM export_lines
