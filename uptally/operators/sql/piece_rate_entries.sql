-- The piece-rate ledger of all components.
SELECT
    coalesce(last_close, TIMESTAMP '1899-12-31') AS date_uid, person_uid,
    'type of: ' || pkey AS issuetype_uid, 20 AS bonustype_uid, price AS bonus,
    issue_id AS issueid, b::DATE AS period_start, component, component_id
FROM priced_work
LEFT JOIN accounts ON username = otv
