-- The bonus falls evenly from 7000 to nothing over the 172.8 minutes that 99.6% uptime allows.
SELECT
    b AS date_uid, person_uid, 'type of: month bonus' AS issuetype_uid, 21 AS bonustype_uid,
    if(minutes > 172.8, 0, 7000 * (1 - minutes / 172.8)) AS bonus, -1::BIGINT AS issueid,
    b::DATE AS period_start, check_name AS component
FROM service_months
