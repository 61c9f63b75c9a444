SELECT social_categoria AS category, co_mun AS territory_id, no_mun AS territory_name, ano AS year,
       list(struct_pack(indicator := social_subcategoria, value := valor) ORDER BY social_subcategoria)
           AS indicators
FROM (
    SELECT * FROM indicator_rows
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(valor)
    QUALIFY line_no = min(line_no) OVER (PARTITION BY social_categoria, co_mun, no_mun, ano, social_subcategoria)
)
GROUP BY ALL
