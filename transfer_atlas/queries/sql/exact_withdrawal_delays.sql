SELECT p.payment_id, p.co_mun AS territory_id,
       min(epoch_us(withdrawn_at) - epoch_us(released_at)) // 1000000 AS delay_seconds
FROM payments p
JOIN withdrawals w ON w.payment_id = p.payment_id AND withdrawn_at >= released_at
GROUP BY ALL
