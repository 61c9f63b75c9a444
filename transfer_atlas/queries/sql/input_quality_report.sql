WITH judged AS (
    SELECT line_no, co_mun,
           CASE WHEN social_categoria IS DISTINCT FROM 'Amparo Básico' THEN 'other_category'
                WHEN co_mun IS NULL OR no_mun IS NULL OR ano IS NULL THEN 'null_key'
                WHEN coalesce(social_subcategoria, '')
                     NOT IN ('Valor repassado', 'Famílias atendidas', 'Benefício médio')
                    THEN 'unlisted_indicator'
                WHEN valor IS NULL OR NOT isfinite(valor) THEN 'no_value'
                WHEN line_no > min(line_no) FILTER (isfinite(valor)) OVER cell THEN 'repeat'
                ELSE 'used' END AS outcome
    FROM indicator_rows
    WINDOW cell AS (PARTITION BY social_categoria, co_mun, no_mun, ano, social_subcategoria)
)
SELECT outcome, count(line_no) AS row_count, count(DISTINCT co_mun) AS territories
FROM (VALUES ('other_category'), ('null_key'), ('unlisted_indicator'), ('no_value'), ('repeat'), ('used'))
    AS outcomes(outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
