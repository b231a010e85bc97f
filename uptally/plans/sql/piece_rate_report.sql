-- periods: november_2012
SELECT
    component_id, component, b::DATE AS period_start, id, pkey, summary, priority_name AS pname,
    in_work_minutes, otv, created, factor, issue_type, issue_max_price, ti, k, price
FROM priced_work
