SELECT territory_id, territory_name,
       coalesce((total_value - avg(total_value) OVER ()) / nullif(stddev_pop(total_value) OVER (), 0), 0)
           AS z_total_value,
       coalesce((beneficiaries - avg(beneficiaries) OVER ()) / nullif(stddev_pop(beneficiaries) OVER (), 0), 0)
           AS z_beneficiaries,
       coalesce((avg_value - avg(avg_value) OVER ()) / nullif(stddev_pop(avg_value) OVER (), 0), 0)
           AS z_avg_value,
       coalesce((value_growth_pct - avg(value_growth_pct) OVER ()) / nullif(stddev_pop(value_growth_pct) OVER (), 0), 0)
           AS z_value_growth_pct,
       coalesce((avg_rate - avg(avg_rate) OVER ()) / nullif(stddev_pop(avg_rate) OVER (), 0), 0)
           AS z_avg_rate,
       coalesce((avg_gap - avg(avg_gap) OVER ()) / nullif(stddev_pop(avg_gap) OVER (), 0), 0)
           AS z_avg_gap
FROM {cluster_features}
