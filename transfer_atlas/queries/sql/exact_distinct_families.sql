WITH served AS (
    SELECT DISTINCT co_mun, date_trunc('month', ref_month) AS first_day, family_id
    FROM payments
    WHERE co_mun IS NOT NULL AND family_id IS NOT NULL
)
SELECT m.co_mun AS territory_id, year(m.first_day)::INTEGER AS year, month(m.first_day)::INTEGER AS month,
       count(DISTINCT family_id) FILTER (s.first_day = m.first_day) AS families,
       count(DISTINCT family_id) AS families_12m
FROM (SELECT DISTINCT co_mun, first_day FROM served) m
JOIN served s ON s.co_mun = m.co_mun AND s.first_day BETWEEN m.first_day - INTERVAL 11 MONTH AND m.first_day
GROUP BY ALL
