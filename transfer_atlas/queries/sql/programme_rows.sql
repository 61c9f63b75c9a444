-- The raw rows that address a cell of the annual table.
SELECT line_no, co_mun AS territory_id, no_mun AS territory_name, ano AS year,
       social_subcategoria AS indicator, CASE WHEN isfinite(valor) THEN valor END AS value
FROM indicator_rows
WHERE social_categoria = 'Amparo Básico'
  AND social_subcategoria IN ('Valor repassado', 'Famílias atendidas', 'Benefício médio')
  AND co_mun IS NOT NULL AND no_mun IS NOT NULL AND ano IS NOT NULL
