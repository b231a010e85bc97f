WITH typed AS (
    SELECT 'person' AS kind, stringvalue AS given_name
    FROM customfieldvalue WHERE customfield = 10510
    UNION ALL
    SELECT 'component', component_info FROM sla_owner
), known AS (
    SELECT 'person' AS kind, username AS name, id FROM userbase
    UNION ALL
    SELECT 'component', cname, id FROM component
)
SELECT kind, given_name, count(*) AS n_rows, (
    SELECT min(id) FROM known
    WHERE known.kind = typed.kind AND lower(rtrim(name, ' ')) = lower(rtrim(given_name, ' '))
) AS loose_id
FROM typed
WHERE given_name IS NOT NULL
    AND NOT EXISTS (FROM known WHERE known.kind = typed.kind AND name = given_name)
GROUP BY kind, given_name
