-- The monthly table of a relation called annual, which the including statement defines.
WITH months AS (
    SELECT *, unnest(range(1, 13))::INTEGER AS month FROM annual WHERE year >= 2021
), weighted AS (
    SELECT *, (CASE WHEN month <= 2 THEN 0.96 WHEN month >= 11 THEN 1.05 ELSE 1 END)::DOUBLE AS seasonality
    FROM months
), paid AS (
    SELECT *,
           round_half_up(total_value / 12 * seasonality, 2) AS paid_est,
           round_half_up(beneficiaries * seasonality, 0) AS beneficiaries_est,
           least(91 + month + (territory_id % 7 + 7) % 7, 100) / 100 AS withdrawal_factor
    FROM weighted
), withdrawn AS (
    SELECT *, round_half_up(paid_est * withdrawal_factor, 2) AS withdrawn_est FROM paid
), rated AS (
    SELECT *,
           round_half_up(withdrawn_est / nullif(paid_est, 0) * 100, 2) AS withdrawal_rate_pct,
           round_half_up(paid_est - withdrawn_est, 2) AS gap
    FROM withdrawn
)
SELECT *, CASE WHEN withdrawal_rate_pct < 92 THEN 'alto'
               WHEN withdrawal_rate_pct < 96 THEN 'moderado' ELSE 'baixo' END AS risk_band
FROM rated
