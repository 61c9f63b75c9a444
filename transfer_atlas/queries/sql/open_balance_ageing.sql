WITH used AS (SELECT DISTINCT * FROM payments WHERE amount_cents > 0 AND co_mun IS NOT NULL),
books AS (
    SELECT p.co_mun AS territory_id, month_end, month_end - released_at::DATE AS age,
           p.amount_cents - coalesce(sum(w.amount_cents) FILTER (withdrawn_at::DATE <= month_end), 0) AS balance
    FROM used p
    JOIN (SELECT DISTINCT last_day(released_at::DATE) AS month_end FROM used) ON released_at::DATE <= month_end
    LEFT JOIN (SELECT DISTINCT * FROM withdrawals) w USING (payment_id)
    GROUP BY payment_id, p.co_mun, released_at, p.amount_cents, month_end
)
SELECT territory_id, month_end, count(*) AS open_payments, sum(balance)::BIGINT AS open_cents,
       sum(if(age <= 30, balance, 0))::BIGINT AS cents_0_30,
       sum(if(age BETWEEN 31 AND 90, balance, 0))::BIGINT AS cents_31_90,
       sum(if(age BETWEEN 91 AND 180, balance, 0))::BIGINT AS cents_91_180,
       sum(if(age > 180, balance, 0))::BIGINT AS cents_over_180
FROM books WHERE balance > 0 GROUP BY ALL
