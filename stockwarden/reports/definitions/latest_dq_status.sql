-- Each table's most recent check, found in one pass by summing up every check and keeping the last.
WITH checks AS (
    SELECT table_name,
           struct(checked_at AS latest_checked_at,
                  count(*) AS total_rules,
                  count_if(status = 'PASS') AS passed_rules,
                  count_if(status = 'FAIL') AS failed_rules) AS outcome
    FROM {rule_results}
    GROUP BY table_name, checked_at
)
SELECT table_name, newest.*, newest.passed_rules / newest.total_rules AS quality_score
FROM (SELECT table_name, max(outcome) AS newest FROM checks GROUP BY table_name)
