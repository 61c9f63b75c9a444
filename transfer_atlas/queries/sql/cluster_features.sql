SELECT territory_id, territory_name, year, coalesce(total_value, 0) AS total_value,
       coalesce(beneficiaries, 0) AS beneficiaries, coalesce(avg_value, 0) AS avg_value,
       coalesce(value_growth_pct, 0) AS value_growth_pct, beneficiary_growth_pct,
       coalesce(rate, 0) AS avg_rate, coalesce(gap, 0) AS avg_gap
FROM {latest_annual_rows}
LEFT JOIN (
    SELECT territory_id, avg(withdrawal_rate_pct::DECIMAL(38, 2)) AS rate, avg(gap::DECIMAL(38, 2)) AS gap
    FROM {monthly_metrics}
    GROUP BY territory_id
) USING (territory_id)
