SELECT
    as_of,
    (date_trunc('month', as_of) - INTERVAL 1 MONTH)::DATE AS def_ddate,
    date_trunc('month', as_of)::DATE AS def_ddatee,
    date_trunc('month', as_of + 1)::DATE AS horizon,
    strftime(def_ddate, '%Y-%-m-%-d') AS period_label
FROM (SELECT DISTINCT created::DATE AS as_of FROM changegroup)
