SELECT territory_id, count(*) AS points,
       CASE WHEN min(total_value) = max(total_value) THEN 0 ELSE regr_slope(total_value, year) END AS slope,
       CASE WHEN min(total_value) < max(total_value) THEN corr(total_value, year) ** 2 END AS r2,
       projected_year, regr_intercept(total_value, year - projected_year) AS projected_value
FROM (SELECT *, max(year) OVER () + 1 AS projected_year FROM {annual_metrics})
WHERE total_value IS NOT NULL
GROUP BY territory_id, projected_year
HAVING count(DISTINCT year) > 1
