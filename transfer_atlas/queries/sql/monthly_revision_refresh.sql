WITH was AS {monthly_metrics},
now AS (WITH annual AS {revision_merge} SELECT * FROM {months_of_annual}),
same AS (SELECT year, count(*) AS n FROM (FROM was INTERSECT FROM now) GROUP BY year)
SELECT year,
       count(*) FILTER (was.risk_band IS NULL) AS inserted,
       count(was.risk_band || now.risk_band) - coalesce(max(same.n), 0) AS updated,
       count(*) FILTER (now.risk_band IS NULL) AS deleted,
       coalesce(max(same.n), 0) AS unchanged,
       coalesce(sum(was.paid_est::DECIMAL(38, 2)), 0)::DOUBLE AS paid_before,
       coalesce(sum(now.paid_est::DECIMAL(38, 2)), 0)::DOUBLE AS paid_after
FROM was
FULL JOIN now USING (territory_id, territory_name, year, month)
LEFT JOIN same USING (year)
GROUP BY year
