SELECT line_no, territory_id, territory_name, year, category, indicator, value
FROM {judged_lines}
WHERE reason IS NULL AND category = 'Amparo Básico'
