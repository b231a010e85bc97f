SELECT component_id, cname AS component, scaled + guaranteed AS max_money
FROM component
JOIN tariff_sheets ON component_id = id
