SELECT territory_id, territory_name, year, published, paid::DOUBLE AS paid_est,
       withdrawn::DOUBLE AS withdrawn_est, gap::DOUBLE AS gap,
       (paid - published::DECIMAL(38, 2))::DOUBLE AS drift
FROM (
    SELECT territory_id, territory_name, year,
           round_half_up(total_value, 2) AS published,
           sum(paid_est::DECIMAL(38, 2)) AS paid,
           sum(withdrawn_est::DECIMAL(38, 2)) AS withdrawn,
           sum(gap::DECIMAL(38, 2)) AS gap
    FROM {monthly_metrics}
    WHERE total_value IS NOT NULL
    GROUP BY ALL
)
