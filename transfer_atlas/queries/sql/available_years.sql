SELECT DISTINCT year, year = max(year) OVER () AS is_default FROM {annual_metrics} ORDER BY year
