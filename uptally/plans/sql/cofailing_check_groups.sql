WITH RECURSIVE sent AS (
    SELECT DISTINCT triggerid, sendto, floor(clock / 60) AS in_minute
    FROM classified_alerts
    WHERE kind = 'PROBLEM'
), adjacent AS (
    SELECT a.triggerid AS node, z.triggerid AS other
    FROM sent a
    JOIN sent z USING (sendto, in_minute)
    WHERE a.triggerid != z.triggerid
    GROUP BY ALL
    HAVING count(DISTINCT in_minute) >= 3
), reach AS (
    SELECT node, other FROM adjacent
    UNION
    SELECT reach.node, adjacent.other FROM reach JOIN adjacent ON adjacent.node = reach.other
)
SELECT
    node AS triggerid, min(other) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM adjacent WHERE adjacent.node = reach.node) AS links
FROM reach
GROUP BY node
