WITH priced AS (
    SELECT b, target_permille, 7000 * (1 - minutes / 43.2 / (1000 - target_permille)) AS bonus
    FROM service_months
    JOIN unnest([990, 993, 996, 999]) AS given(target_permille) ON true
)
SELECT
    target_permille, b::DATE AS period_start, count(*) FILTER (bonus > 0.001) AS paid,
    count(*) FILTER (bonus <= 0.001) AS unpaid, count(*) FILTER (bonus IS NULL) AS unmeasured,
    coalesce(sum(bonus) FILTER (bonus > 0.001), 0) AS total_bonus
FROM priced
GROUP BY ALL
