SELECT risk_band, count(*) AS territory_months
FROM {latest_monthly_rows}
GROUP BY risk_band
ORDER BY risk_band
