SELECT territory_id, territory_name, year, month, paid_est, withdrawn_est, gap, withdrawal_rate_pct, risk_band
FROM {monthly_metrics}
