SELECT year, month, risk_band, count(*) AS territory_months,
       coalesce(sum(paid_est::DECIMAL(38, 2)), 0)::DOUBLE AS paid_est,
       coalesce(sum(withdrawn_est::DECIMAL(38, 2)), 0)::DOUBLE AS withdrawn_est,
       coalesce(sum(gap::DECIMAL(38, 2)), 0)::DOUBLE AS gap
FROM {monthly_metrics}
GROUP BY year, month, risk_band
