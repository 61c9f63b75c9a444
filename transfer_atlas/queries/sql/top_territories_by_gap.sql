SELECT (row_number() OVER (ORDER BY gap DESC, territory_name))::INTEGER AS position, *
FROM (
    SELECT territory_name, coalesce(sum(gap::DECIMAL(38, 2)), 0)::DOUBLE AS gap
    FROM {latest_monthly_rows}
    GROUP BY territory_name
)
ORDER BY position
LIMIT 15
