SELECT territory_id, territory_name, year, avg_value, total_value / beneficiaries AS implied_avg,
       (implied_avg - avg_value) / avg_value * 100 AS deviation_pct
FROM {annual_metrics}
WHERE beneficiaries > 0 AND avg_value > 0 AND deviation_pct NOT BETWEEN -10 AND 10
