-- The annual table of a relation called cells, which the including statement defines.
SELECT *,
       round_half_up((total_value - lag(total_value) OVER w) / nullif(lag(total_value) OVER w, 0) * 100, 2)
           AS value_growth_pct,
       round_half_up((beneficiaries - lag(beneficiaries) OVER w) / nullif(lag(beneficiaries) OVER w, 0) * 100, 2)
           AS beneficiary_growth_pct
FROM (
    SELECT territory_id, territory_name, year,
           max(value) FILTER (indicator = 'Valor repassado') AS total_value,
           max(value) FILTER (indicator = 'Famílias atendidas') AS beneficiaries,
           max(value) FILTER (indicator = 'Benefício médio') AS avg_value
    FROM cells
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY territory_id ORDER BY year, territory_name)
