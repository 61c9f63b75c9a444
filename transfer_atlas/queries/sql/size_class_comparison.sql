SELECT year,
       CASE WHEN population IS NULL OR population <= 0 THEN 'unknown'
            WHEN population < 20000 THEN 'small'
            WHEN population < 100000 THEN 'medium' ELSE 'large' END AS size_class,
       count(DISTINCT territory_id) AS territories,
       coalesce(sum(total_value), 0) AS total_value,
       coalesce(sum(beneficiaries), 0) AS beneficiaries,
       median(avg_value) AS median_avg_value
FROM {annual_metrics}
LEFT JOIN territories ON co_mun = territory_id
GROUP BY ALL
