SELECT year, e.risk_band AS estimated_band, o.risk_band AS observed_band, count(*) AS pairs,
       count(DISTINCT territory_id) AS territories,
       avg(abs(e.withdrawal_rate_pct - o.withdrawal_rate_pct)) AS mean_abs_rate_error
FROM {monthly_metrics} e
JOIN {observed_monthly_metrics} o USING (territory_id, year, month)
WHERE e.withdrawal_rate_pct IS NOT NULL AND o.withdrawal_rate_pct IS NOT NULL
GROUP BY ALL
