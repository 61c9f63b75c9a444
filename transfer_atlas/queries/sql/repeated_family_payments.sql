SELECT family_id, year(ref_month)::INTEGER AS year, month(ref_month)::INTEGER AS month,
       count(*) FILTER (amount_cents > 0) AS instalments,
       count(*) FILTER (amount_cents < 0) AS reversals,
       count(DISTINCT co_mun) FILTER (amount_cents > 0) AS territories,
       sum(amount_cents)::BIGINT AS net_cents
FROM (SELECT DISTINCT * FROM payments)
WHERE family_id IS NOT NULL
GROUP BY ALL
HAVING instalments - reversals > 1
