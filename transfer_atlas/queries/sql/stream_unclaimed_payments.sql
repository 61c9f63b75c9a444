SELECT DISTINCT payment_id, co_mun AS territory_id, family_id, ref_month, amount_cents
FROM payments p
WHERE amount_cents > 0 AND NOT EXISTS (
    FROM withdrawals w
    WHERE w.payment_id = p.payment_id AND withdrawn_at BETWEEN released_at AND released_at + INTERVAL 720 HOUR
)
