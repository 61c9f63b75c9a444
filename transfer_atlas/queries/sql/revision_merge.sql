WITH winners AS {stream_latest_revisions},
cells AS (
    SELECT * FROM {first_figures} ANTI JOIN winners USING (territory_id, territory_name, year, indicator)
    UNION ALL
    SELECT territory_id, territory_name, year, indicator, value FROM winners WHERE NOT retracted
)
SELECT * FROM {annual_of_cells}
