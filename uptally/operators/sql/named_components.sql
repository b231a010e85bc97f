-- The component that each name stands for.
SELECT cname AS component, min(id) AS component_id FROM component GROUP BY cname
