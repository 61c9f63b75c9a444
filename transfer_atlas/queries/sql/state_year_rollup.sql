WITH placed AS (
    SELECT a.*, s.co_uf, s.region_name
    FROM {annual_metrics} a
    LEFT JOIN territories t ON t.co_mun = a.territory_id
    LEFT JOIN states s ON s.co_uf = t.co_uf
)
SELECT year, area_level, coalesce(place, 'unknown') AS area, count(DISTINCT territory_id) AS territories,
       coalesce(sum(total_value), 0) AS total_value, coalesce(sum(beneficiaries), 0) AS beneficiaries
FROM (
    SELECT *, 'state' AS area_level, co_uf::VARCHAR AS place FROM placed
    UNION ALL SELECT *, 'region', region_name FROM placed
    UNION ALL SELECT *, 'all', 'all' FROM placed
)
GROUP BY ALL
