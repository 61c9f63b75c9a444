SELECT year, count(*) AS rows_tested, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       CASE WHEN min(target) < max(target) THEN 1 - sum(miss * miss) / sum(deviation * deviation) END AS r2
FROM (
    SELECT year, target, lag_value_1 - target AS miss, target - avg(target) OVER (PARTITION BY year) AS deviation
    FROM {forecast_features}
)
GROUP BY year
