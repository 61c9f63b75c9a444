WITH growth AS (
    SELECT *, value_growth_pct::VARCHAR::DECIMAL(30, 4) AS exact FROM {annual_metrics}
), quartiles AS (
    SELECT year, quantile_cont(exact, 0.25) AS low, quantile_cont(exact, 0.75) AS high
    FROM growth
    GROUP BY year
)
SELECT territory_id, territory_name, year, value_growth_pct, low::DOUBLE AS q1, high::DOUBLE AS q3,
       CASE WHEN exact > high THEN 'up' ELSE 'down' END AS direction
FROM growth JOIN quartiles USING (year)
WHERE exact NOT BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)
