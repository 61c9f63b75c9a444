WITH present AS (SELECT DISTINCT territory_id, year FROM {annual_metrics}),
spans AS (
    SELECT territory_id, year + 1 AS first_missing,
           lead(year) OVER (PARTITION BY territory_id ORDER BY year) - 1 AS last_missing
    FROM present
)
SELECT *, last_missing - first_missing + 1 AS missing_years,
       NOT EXISTS (FROM present WHERE year BETWEEN first_missing AND last_missing) AS missing_everywhere
FROM spans
WHERE last_missing >= first_missing
