WITH sums AS (
    SELECT territory_id, year, sum(total_value) AS t, sum(beneficiaries) AS f FROM {annual_metrics} GROUP BY ALL
), steps AS (
    SELECT a.year, max(b.year) AS previous_year
    FROM (SELECT DISTINCT year FROM sums) a JOIN (SELECT DISTINCT year FROM sums) b ON b.year < a.year GROUP BY ALL
), pairs AS (
    SELECT steps.*, a.t AS t0, a.f AS f0, b.t AS t1, b.f AS f1, coalesce(t0 > 0 AND f0 > 0 AND t1 > 0 AND f1 > 0, false) AS sound
    FROM steps CROSS JOIN (SELECT DISTINCT territory_id FROM sums) ids
    LEFT JOIN sums a ON a.territory_id = ids.territory_id AND a.year = previous_year
    LEFT JOIN sums b ON b.territory_id = ids.territory_id AND b.year = steps.year
), parts AS (
    SELECT year, previous_year,
           coalesce(sum((f1 - f0) * (t0 / f0 + t1 / f1) / 2) FILTER (sound), 0) AS family_effect,
           coalesce(sum((t1 / f1 - t0 / f0) * (f0 + f1) / 2) FILTER (sound), 0) AS benefit_effect,
           coalesce(sum(t1) FILTER (t0 IS NULL), 0) AS entered,
           coalesce(-sum(t0) FILTER (t1 IS NULL), 0) AS exited,
           coalesce(sum(t1 - t0) FILTER (NOT sound), 0) AS unexplained
    FROM pairs GROUP BY ALL
)
SELECT year, previous_year, family_effect + benefit_effect + entered + exited + unexplained AS change,
       * EXCLUDE (year, previous_year)
FROM parts
