WITH risky AS (
    SELECT *, make_date(year, month, 1) AS first_day FROM {observed_monthly_metrics} WHERE risk_band = 'alto'
), marked AS (
    SELECT *, lag(first_day) OVER (PARTITION BY territory_id ORDER BY first_day)
                  IS DISTINCT FROM (first_day - INTERVAL 1 MONTH)::DATE AS opens
    FROM risky
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY territory_id ORDER BY first_day) AS streak FROM marked
)
SELECT territory_id, min(first_day) AS first_month, max(first_day) AS last_month,
       count(*)::INTEGER AS months, sum(gap_cents)::BIGINT AS gap_cents,
       min(withdrawal_rate_pct) AS lowest_rate_pct
FROM numbered
GROUP BY territory_id, streak
HAVING count(*) >= 2
