WITH events AS (
    SELECT *, NULL::BIGINT AS revision_id, NULL::TIMESTAMP AS valid_from FROM {first_figures}
    UNION
    SELECT co_mun, no_mun, ano, social_subcategoria, CASE WHEN isfinite(valor) THEN valor END, revision_id, published_at
    FROM indicator_revisions
    WHERE social_categoria = 'Amparo Básico'
      AND social_subcategoria IN ('Valor repassado', 'Famílias atendidas', 'Benefício médio')
      AND co_mun IS NOT NULL AND no_mun IS NOT NULL AND ano IS NOT NULL
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY co_mun, no_mun, ano, social_subcategoria, published_at)
), versions AS (
    SELECT * FROM events
    WINDOW cell AS (PARTITION BY territory_id, territory_name, year, indicator ORDER BY valid_from NULLS FIRST)
    QUALIFY value IS DISTINCT FROM lag(value) OVER cell
)
SELECT territory_id, territory_name, year, indicator, row_number() OVER cell AS version, value, revision_id,
       valid_from, lead(valid_from) OVER cell AS valid_to
FROM versions
WINDOW cell AS (PARTITION BY territory_id, territory_name, year, indicator ORDER BY valid_from NULLS FIRST)
