WITH years AS {annual_metrics}, monthly AS {monthly_metrics},
checks(check_name, checked, failed) AS (
    SELECT 'one_row_per_year', count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM years GROUP BY territory_id, year)
    UNION ALL
    SELECT 'all_years', count(*), count(*) FILTER (n < (SELECT count(DISTINCT year) FROM years))
    FROM (SELECT count(DISTINCT year) AS n FROM years GROUP BY territory_id)
    UNION ALL
    SELECT 'all_indicators', count(*), count(*) FILTER (total_value + beneficiaries + avg_value IS NULL)
    FROM years
    UNION ALL
    SELECT 'twelve_months', count(*), count(*) FILTER (n <> 12)
    FROM (
        SELECT count(month) AS n FROM years LEFT JOIN monthly USING (territory_id, territory_name, year)
        WHERE year >= 2021
        GROUP BY territory_id, territory_name, year
    )
    UNION ALL
    SELECT 'withdrawn_within_paid', count(paid_est), count(*) FILTER (withdrawn_est > paid_est) FROM monthly
    UNION ALL
    SELECT 'mean_rate_above_90', 1, (coalesce(mean_withdrawal_rate_pct, 0) <= 90)::BIGINT FROM {run_summary}
)
SELECT *, failed = 0 AS passed FROM checks
