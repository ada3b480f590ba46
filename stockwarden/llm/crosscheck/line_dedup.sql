SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id < keeper) AS n_dropped,
    sha256(coalesce(
        string_agg(line, chr(10) ORDER BY number) FILTER (keeper IS NULL OR doc_id = keeper),
        '')) AS kept_sha256
FROM {keyed_lines}
LEFT JOIN (
    SELECT key, max(doc_id) AS keeper FROM {keyed_lines} WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5) USING (key)
GROUP BY doc_id
