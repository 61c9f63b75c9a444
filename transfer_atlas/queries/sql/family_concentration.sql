SELECT territory_id, territory_name, beneficiaries, row_number() OVER largest_first AS position,
       100 * beneficiaries / sum(beneficiaries) OVER () AS share_pct,
       100 * sum(beneficiaries) OVER largest_first / sum(beneficiaries) OVER () AS cumulative_share_pct
FROM {latest_annual_rows}
WHERE beneficiaries > 0
WINDOW largest_first AS (ORDER BY beneficiaries DESC, territory_id, territory_name)
