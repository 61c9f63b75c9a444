WITH paid AS (
    SELECT co_mun AS territory_id, year(ref_month)::INTEGER AS year, month(ref_month)::INTEGER AS month,
           count(DISTINCT family_id) AS families, sum(amount_cents) AS cents
    FROM (SELECT DISTINCT * FROM payments WHERE co_mun IS NOT NULL)
    GROUP BY ALL
), withdrawn AS (
    SELECT co_mun AS territory_id, year(ref_month)::INTEGER AS year, month(ref_month)::INTEGER AS month,
           sum(amount_cents) AS cents
    FROM (SELECT DISTINCT * FROM withdrawals WHERE co_mun IS NOT NULL)
    GROUP BY ALL
)
SELECT territory_id, year, month, coalesce(families, 0) AS beneficiaries,
       coalesce(paid.cents, 0)::BIGINT AS paid_cents,
       coalesce(withdrawn.cents, 0)::BIGINT AS withdrawn_cents,
       paid_cents - withdrawn_cents AS gap_cents,
       round((100000::HUGEINT * withdrawn_cents // nullif(paid_cents, 0)) / 10) / 100 AS withdrawal_rate_pct,
       CASE WHEN withdrawal_rate_pct < 92 THEN 'alto'
            WHEN withdrawal_rate_pct < 96 THEN 'moderado' ELSE 'baixo' END AS risk_band
FROM paid FULL JOIN withdrawn USING (territory_id, year, month)
