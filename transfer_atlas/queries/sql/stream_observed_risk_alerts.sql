SELECT * EXCLUDE (beneficiaries, gap_cents) FROM {observed_monthly_metrics} WHERE risk_band <> 'baixo'
