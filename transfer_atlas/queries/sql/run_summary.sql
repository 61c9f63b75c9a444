WITH monthly AS {monthly_metrics}
SELECT count(DISTINCT year) AS years_covered,
       count(DISTINCT territory_id) AS territories_covered,
       max(year) AS latest_year,
       first(territory_name ORDER BY year DESC, total_value DESC NULLS LAST, territory_id, territory_name)
           AS top_territory,
       first(total_value ORDER BY year DESC, total_value DESC NULLS LAST) AS top_value,
       (SELECT count(*) FROM monthly) AS monthly_rows,
       (SELECT round_half_up(avg(withdrawal_rate_pct::DECIMAL(38, 2)), 2) FROM monthly)
           AS mean_withdrawal_rate_pct
FROM {annual_metrics}
