SELECT
    CASE grouping(scheme, pay_year, period_start)
        WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'scheme' ELSE 'total'
    END AS grain,
    scheme, pay_year, period_start, count(*) AS ledger_rows, count(DISTINCT person_uid) AS persons,
    coalesce(sum(bonus) FILTER (bonus > 0), 0) AS credits,
    coalesce(sum(bonus) FILTER (bonus < 0), 0) AS debits, credits + debits AS net
FROM (SELECT *, year(period_start)::INT AS pay_year FROM bonus_ledger_publish)
GROUP BY ROLLUP (scheme, pay_year, period_start)
HAVING ledger_rows > 0
