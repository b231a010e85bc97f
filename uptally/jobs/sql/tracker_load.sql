WITH edits AS (
    SELECT id, issueid IN (SELECT id FROM issues) AS is_loaded FROM changegroup
), judged AS (
    SELECT 'issues' AS table_name, 'loaded' AS outcome FROM issues
    UNION ALL SELECT 'component', 'loaded' FROM component
    UNION ALL SELECT 'issue_codes', 'loaded' FROM issue_codes
    UNION ALL SELECT 'userbase', 'loaded' FROM userbase
    UNION ALL SELECT 'membershipbase', 'loaded' FROM membershipbase
    UNION ALL SELECT 'changegroup', if(is_loaded, 'loaded', 'no_issue') FROM edits
    UNION ALL
    SELECT 'changeitem', if(groupid IN (SELECT id FROM edits WHERE is_loaded), 'loaded', 'no_group')
    FROM changeitem
    UNION ALL
    SELECT 'customfieldvalue', if(issue IN (SELECT id FROM issues), 'loaded', 'no_issue')
    FROM customfieldvalue
    UNION ALL
    SELECT 'nodeassociation', CASE
        WHEN source_node_id NOT IN (SELECT id FROM issues) THEN 'no_issue'
        WHEN association_type = 'IssueComponent' AND sink_node_id NOT IN (SELECT id FROM component)
            THEN 'no_component'
        ELSE 'loaded'
    END
    FROM nodeassociation
)
SELECT table_name, outcome, count(*) AS n_rows FROM judged GROUP BY ALL
