SELECT *,
       round_half_up((filled_value - lag(filled_value) OVER w) / nullif(lag(filled_value) OVER w, 0) * 100, 2)
           AS value_growth_pct,
       round_half_up((filled_beneficiaries - lag(filled_beneficiaries) OVER w) / nullif(lag(filled_beneficiaries) OVER w, 0) * 100, 2)
           AS beneficiary_growth_pct
FROM (
    SELECT territory_id, territory_name, year,
           last_value(total_value IGNORE NULLS) OVER so_far AS filled_value,
           last_value(beneficiaries IGNORE NULLS) OVER so_far AS filled_beneficiaries
    FROM {annual_metrics}
    WINDOW so_far AS (PARTITION BY territory_id ORDER BY year, territory_name)
)
WINDOW w AS (PARTITION BY territory_id ORDER BY year, territory_name)
