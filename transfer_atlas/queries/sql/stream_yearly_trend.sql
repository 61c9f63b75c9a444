SELECT year, count(*) AS figures, sum(value) AS total_value
FROM {first_figures}
WHERE indicator = 'Valor repassado'
GROUP BY year
