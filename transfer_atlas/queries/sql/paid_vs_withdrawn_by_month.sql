SELECT year, month,
       coalesce(sum(paid_est::DECIMAL(38, 2)), 0)::DOUBLE AS paid_est,
       coalesce(sum(withdrawn_est::DECIMAL(38, 2)), 0)::DOUBLE AS withdrawn_est
FROM {latest_monthly_rows}
GROUP BY year, month
ORDER BY month
