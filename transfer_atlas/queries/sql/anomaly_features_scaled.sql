SELECT territory_id, territory_name, year, month,
       coalesce((paid_est - avg(paid_est) OVER ()) / nullif(stddev_pop(paid_est) OVER (), 0), 0)
           AS z_paid_est,
       coalesce((withdrawn_est - avg(withdrawn_est) OVER ()) / nullif(stddev_pop(withdrawn_est) OVER (), 0), 0)
           AS z_withdrawn_est,
       coalesce((gap - avg(gap) OVER ()) / nullif(stddev_pop(gap) OVER (), 0), 0)
           AS z_gap,
       coalesce((withdrawal_rate_pct - avg(withdrawal_rate_pct) OVER ()) / nullif(stddev_pop(withdrawal_rate_pct) OVER (), 0), 0)
           AS z_withdrawal_rate_pct,
       coalesce((beneficiaries_est - avg(beneficiaries_est) OVER ()) / nullif(stddev_pop(beneficiaries_est) OVER (), 0), 0)
           AS z_beneficiaries_est
FROM (
    SELECT territory_id, territory_name, year, month,
           coalesce(COLUMNS(['paid_est', 'withdrawn_est', 'gap', 'withdrawal_rate_pct', 'beneficiaries_est']), 0)
    FROM {monthly_metrics}
)
