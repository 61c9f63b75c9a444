SELECT year, coalesce(sum(total_value), 0) AS total_value
FROM {annual_metrics}
GROUP BY year
ORDER BY year
