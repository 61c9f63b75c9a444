SELECT withdrawn_at::DATE AS withdrawn_on, co_uf AS state_id, count(*) AS withdrawal_count,
       sum(amount_cents)::BIGINT AS withdrawn_cents, max(amount_cents) AS largest_cents
FROM (SELECT DISTINCT * FROM withdrawals WHERE withdrawn_at IS NOT NULL)
LEFT JOIN territories USING (co_mun)
GROUP BY ALL
