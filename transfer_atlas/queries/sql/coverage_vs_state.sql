SELECT *, coverage / nullif(state_coverage, 0) AS coverage_ratio
FROM (
    SELECT territory_id, co_uf AS state_id, beneficiaries, population,
           1000 * beneficiaries / population AS coverage,
           1000 * sum(beneficiaries) OVER state / sum(population) OVER state AS state_coverage
    FROM (SELECT territory_id, max(beneficiaries) AS beneficiaries FROM {latest_annual_rows} GROUP BY ALL)
    JOIN territories ON co_mun = territory_id
    WHERE beneficiaries IS NOT NULL AND population > 0 AND co_uf IS NOT NULL
    WINDOW state AS (PARTITION BY co_uf)
)
