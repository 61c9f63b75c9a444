WITH codes AS (
    SELECT trim(lower(strip_accents(no_mun)), ' ') AS plain, min(co_mun) AS code
    FROM territories GROUP BY ALL HAVING count(*) = 1
), mended AS (
    SELECT raw.*, code, official.no_mun AS official_name,
           if(trim(lower(strip_accents(social_categoria)), ' ') = 'amparo basico', 'Amparo Básico', social_categoria) AS category,
           CASE trim(lower(strip_accents(social_subcategoria)), ' ')
               WHEN 'valor repassado' THEN 'Valor repassado'
               WHEN 'familias atendidas' THEN 'Famílias atendidas'
               WHEN 'beneficio medio' THEN 'Benefício médio' ELSE social_subcategoria END AS indicator
    FROM indicator_rows raw
    LEFT JOIN codes ON plain = if(raw.co_mun IS NULL, trim(lower(strip_accents(raw.no_mun)), ' '), NULL)
    LEFT JOIN territories official ON official.co_mun = coalesce(raw.co_mun, code)
)
SELECT line_no, coalesce(co_mun, code) AS co_mun, coalesce(official_name, no_mun) AS no_mun, ano,
       category AS social_categoria, indicator AS social_subcategoria, CASE WHEN isfinite(valor) THEN valor END AS valor,
       category IS DISTINCT FROM social_categoria OR indicator IS DISTINCT FROM social_subcategoria AS label_repaired,
       code IS NOT NULL AS code_repaired,
       official_name IS NOT NULL AND official_name IS DISTINCT FROM no_mun AS name_repaired
FROM mended
