WITH RECURSIVE adjacent AS (
    SELECT DISTINCT a.component_id AS node, z.component_id AS other
    FROM issue_components a
    JOIN issue_components z USING (issue_id)
    JOIN issues ON id = issue_id
    WHERE issuetype = 32 AND a.component_id != z.component_id
), reach AS (
    SELECT id AS node, id AS other FROM component
    UNION
    SELECT reach.node, adjacent.other FROM reach JOIN adjacent ON adjacent.node = reach.other
)
SELECT
    node AS component_id, min(other) AS cluster_id, count(*) AS cluster_size,
    (SELECT count(*) FROM adjacent WHERE adjacent.node = reach.node) AS neighbours
FROM reach
GROUP BY node
