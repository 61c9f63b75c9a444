WITH drawn AS (
    SELECT payment_id, count(*) AS times, sum(amount_cents) AS cents, min(withdrawn_at)::DATE AS first_day
    FROM (SELECT DISTINCT * FROM withdrawals WHERE payment_id IS NOT NULL)
    GROUP BY payment_id
)
SELECT payment_id, co_mun AS territory_id, amount_cents AS paid_cents,
       coalesce(times, 0) AS withdrawal_count, coalesce(cents, 0)::BIGINT AS withdrawn_cents,
       first_day AS first_withdrawn_on,
       CASE WHEN amount_cents IS NULL THEN 'no_payment'
            WHEN amount_cents <= 0 THEN 'not_payable'
            WHEN times IS NULL THEN 'unclaimed'
            WHEN cents < amount_cents THEN 'partial'
            WHEN cents = amount_cents THEN 'settled' ELSE 'overdrawn' END AS status
FROM (SELECT DISTINCT * FROM payments) FULL JOIN drawn USING (payment_id)
