SELECT (row_number() OVER (ORDER BY total_value DESC, territory_id, territory_name))::INTEGER AS position,
       territory_id, territory_name, year, total_value, avg_value
FROM {latest_annual_rows}
WHERE total_value IS NOT NULL
ORDER BY position
LIMIT 15
