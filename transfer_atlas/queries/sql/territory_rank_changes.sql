SELECT *, lag(value_rank) OVER w AS previous_rank, lag(value_rank) OVER w - value_rank AS places_gained
FROM (
    SELECT territory_id, territory_name, year, total_value,
           rank() OVER (PARTITION BY year ORDER BY total_value DESC) AS value_rank
    FROM {annual_metrics}
    WHERE total_value IS NOT NULL
)
WINDOW w AS (PARTITION BY territory_id ORDER BY year, territory_name)
