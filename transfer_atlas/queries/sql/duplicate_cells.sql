SELECT territory_id, territory_name, year, indicator, count(*) AS copies,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value,
       min(line_no) FILTER (value IS NOT NULL) AS kept_line_no,
       first(value ORDER BY line_no) FILTER (value IS NOT NULL) AS kept_value
FROM {programme_rows}
GROUP BY territory_id, territory_name, year, indicator
HAVING count(*) > 1
