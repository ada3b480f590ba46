-- Stock reports judged one by one, so that a repeated key fails nothing.
SELECT * REPLACE (
           trim(replace('; ' || failure_reason, '; duplicate_logical_key', ''), '; ')
           AS failure_reason),
       landed_at::DATE - event_date AS landing_lag
FROM {judged_inventory}
