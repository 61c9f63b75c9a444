SELECT co_mun AS territory_id, no_mun AS territory_name, ano AS year, social_subcategoria AS indicator,
       revision_id, CASE WHEN isfinite(valor) THEN valor END AS value, value IS NULL AS retracted
FROM indicator_revisions
WHERE social_categoria = 'Amparo Básico'
  AND social_subcategoria IN ('Valor repassado', 'Famílias atendidas', 'Benefício médio')
  AND co_mun IS NOT NULL AND no_mun IS NOT NULL AND ano IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY co_mun, no_mun, ano, social_subcategoria ORDER BY published_at DESC, revision_id DESC
) = 1
