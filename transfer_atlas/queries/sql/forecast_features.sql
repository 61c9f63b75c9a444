SELECT *, CASE WHEN year = max(year) OVER () THEN 'test' ELSE 'train' END AS split
FROM (
    SELECT *, lag(total_value) OVER w AS lag_value_1, lag(total_value, 2) OVER w AS lag_value_2,
           lag(beneficiaries) OVER w AS lag_beneficiaries_1, lag(avg_value) OVER w AS lag_avg_1,
           lag(value_growth_pct) OVER w AS lag_growth_1, total_value AS target
    FROM {annual_metrics}
    WINDOW w AS (PARTITION BY territory_id ORDER BY year, territory_name)
)
WHERE COLUMNS(*) IS NOT NULL
