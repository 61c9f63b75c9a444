WITH served AS (
    SELECT DISTINCT co_mun, family_id, date_trunc('month', ref_month) AS first_day
    FROM payments
    WHERE co_mun IS NOT NULL AND family_id IS NOT NULL AND amount_cents > 0
), flows AS (
    SELECT co_mun, first_day,
           first_day = min(first_day) OVER (PARTITION BY co_mun, family_id) AS is_first,
           (co_mun, family_id, first_day - INTERVAL 1 MONTH) IN (FROM served) AS paid_before,
           (co_mun, family_id, first_day + INTERVAL 1 MONTH) IN (FROM served) AS paid_after
    FROM served
)
SELECT co_mun AS territory_id, year(first_day)::INTEGER AS year, month(first_day)::INTEGER AS month,
       count(*) AS families,
       count(*) FILTER (is_first) AS new,
       count(*) FILTER (NOT is_first AND NOT paid_before) AS returned,
       count(*) FILTER (paid_before) AS continuing,
       CASE WHEN first_day < (SELECT date_trunc('month', max(ref_month)) FROM payments)
            THEN count(*) FILTER (NOT paid_after) END AS leaving
FROM flows
GROUP BY co_mun, first_day
