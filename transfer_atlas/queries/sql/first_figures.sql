-- The earliest usable figure of every cell.
SELECT territory_id, territory_name, year, indicator, value
FROM {programme_rows}
WHERE value IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY territory_id, territory_name, year, indicator)
