SELECT year,
       count(*) FILTER (beneficiary_growth_pct > 0) AS expanding,
       count(*) FILTER (beneficiary_growth_pct < 0) AS shrinking,
       count(*) FILTER (beneficiary_growth_pct = 0) AS steady,
       count(*) FILTER (beneficiary_growth_pct IS NULL) AS undetermined,
       median(beneficiary_growth_pct) AS median_beneficiary_growth_pct,
       median(value_growth_pct) AS median_value_growth_pct
FROM {annual_metrics}
GROUP BY year
