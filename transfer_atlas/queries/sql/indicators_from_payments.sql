WITH yearly AS (
    SELECT co_mun, year(ref_month)::INTEGER AS ano, sum(amount_cents) / 100 AS total,
           count(DISTINCT family_id)::DOUBLE AS families
    FROM (SELECT DISTINCT * FROM payments WHERE co_mun IS NOT NULL)
    GROUP BY ALL
)
SELECT co_mun, no_mun, ano, 'Amparo Básico' AS social_categoria,
       unnest(['Valor repassado', 'Famílias atendidas', 'Benefício médio']) AS social_subcategoria,
       unnest([total, families, total / nullif(families, 0)]) AS valor
FROM yearly LEFT JOIN territories USING (co_mun)
