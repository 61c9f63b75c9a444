WITH paid AS (SELECT DISTINCT * FROM payments), withdrawn AS (SELECT DISTINCT * FROM withdrawals)
SELECT m::INTEGER AS month,
       (CASE WHEN m <= 2 THEN 0.96 WHEN m >= 11 THEN 1.05 ELSE 1 END)::DOUBLE AS assumed_seasonality,
       (SELECT count(*) FROM paid WHERE month(ref_month) = m AND amount_cents > 0) AS payment_count,
       (SELECT avg(amount_cents) FROM paid WHERE month(ref_month) = m AND amount_cents > 0)
           / (SELECT avg(amount_cents) FROM paid WHERE amount_cents > 0) AS observed_seasonality,
       (SELECT coalesce(sum(amount_cents), 0) FROM withdrawn WHERE month(ref_month) = m)
           / (SELECT nullif(sum(amount_cents), 0) FROM paid WHERE month(ref_month) = m)
           AS observed_withdrawal_factor
FROM range(1, 13) AS calendar(m)
