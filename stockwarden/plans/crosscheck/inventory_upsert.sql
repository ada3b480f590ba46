WITH source AS (
    SELECT * EXCLUDE (landed_at) FROM (
        SELECT DISTINCT ON (event_date, store_id, product_id)
               landed_at, * EXCLUDE (landed_at, failure_reason)
        FROM {judged_resend}
        WHERE failure_reason IN ('', 'duplicate_logical_key')
        ORDER BY ALL DESC NULLS LAST
    )
)
SELECT *, 'kept' AS merge_action
FROM {passed_inventory} ANTI JOIN source USING (event_date, store_id, product_id)
UNION ALL
SELECT *, 'updated'
FROM source SEMI JOIN {passed_inventory} USING (event_date, store_id, product_id)
UNION ALL
SELECT *, 'inserted'
FROM source ANTI JOIN {passed_inventory} USING (event_date, store_id, product_id)
