SELECT social_categoria AS category, social_subcategoria AS indicator, ano AS year,
       count(*) AS row_count, count(DISTINCT co_mun) AS territories
FROM indicator_rows
WHERE COLUMNS(* EXCLUDE (no_mun)) IS NOT NULL AND isfinite(valor)
GROUP BY ALL
