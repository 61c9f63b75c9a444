SELECT *,
       row_number() OVER (PARTITION BY territory_id ORDER BY last_year DESC, years_used DESC, territory_name) = 1
           AS is_current,
       count(*) OVER (PARTITION BY territory_id) AS names_of_id,
       count(*) OVER (PARTITION BY territory_name) AS ids_with_name
FROM (
    SELECT territory_id, territory_name, min(year) AS first_year, max(year) AS last_year, count(*) AS years_used
    FROM {annual_metrics}
    GROUP BY ALL
)
