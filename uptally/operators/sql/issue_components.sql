-- Which existing components each issue is linked to.
SELECT DISTINCT source_node_id AS issue_id, id AS component_id, cname AS component
FROM nodeassociation
JOIN component ON id = sink_node_id
WHERE association_type = 'IssueComponent'
