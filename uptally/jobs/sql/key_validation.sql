WITH counted AS (
    SELECT
        'responsible' AS rule, issue AS key_id, NULL::INT AS key_code, NULL::VARCHAR AS key_name,
        count(*) AS n_rows, count(DISTINCT stringvalue) AS n_values
    FROM customfieldvalue WHERE customfield = 10510 GROUP BY issue
    UNION ALL
    SELECT 'override', issue, NULL, NULL, count(*), count(DISTINCT numbervalue)
    FROM customfieldvalue WHERE customfield = 11020 GROUP BY issue
    UNION ALL
    SELECT 'tariff', component_id, priority_id, NULL, count(*), count(DISTINCT factor)
    FROM sla_factor WHERE component_id IS NOT NULL AND priority_id IS NOT NULL
    GROUP BY component_id, priority_id
    UNION ALL
    SELECT 'component_name', NULL, NULL, cname, count(*), count(DISTINCT id)
    FROM component GROUP BY cname
    UNION ALL
    SELECT 'username', NULL, NULL, username, count(*), count(DISTINCT id)
    FROM userbase GROUP BY username
    UNION ALL
    SELECT 'service', NULL, NULL, check_name, count(*), count(DISTINCT owner_id)
    FROM sla_owner WHERE check_name IS NOT NULL GROUP BY check_name
)
FROM counted WHERE n_rows > 1
