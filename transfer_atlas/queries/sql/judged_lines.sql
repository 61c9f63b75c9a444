-- Every CSV line that is not skipped, with its typed fields and the reason for rejecting it, if any.
WITH split AS (
    SELECT line_no, file_name, raw_line,
           regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){6}') AS well_formed,
           [CASE WHEN part LIKE '"%' THEN replace(part[2:-2], '""', '"') ELSE part END
            FOR part IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM indicator_csv
    WHERE raw_line <> '' AND NOT regexp_matches(raw_line, '^\x{FEFF}?co_mun,')
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(fields[1], ' *[+-]?[0-9]+ *') THEN try_cast(fields[1] AS BIGINT) END
               AS territory_id,
           nullif(fields[2], '') AS territory_name,
           CASE WHEN regexp_full_match(fields[3], ' *[+-]?[0-9]+ *') THEN try_cast(fields[3] AS INTEGER) END
               AS year,
           nullif(fields[4], '') AS category,
           nullif(fields[5], '') AS indicator,
           CASE WHEN regexp_full_match(fields[6], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(try_cast(fields[6] AS DOUBLE))
                THEN try_cast(fields[6] AS DOUBLE) END AS value
    FROM split
)
SELECT *, CASE WHEN NOT well_formed THEN 'bad_shape'
               WHEN territory_id IS NULL OR territory_name IS NULL OR year IS NULL THEN 'bad_key'
               WHEN value IS NULL AND trim(fields[6], ' ') NOT IN ('', 'NaN') THEN 'bad_value' END AS reason
FROM typed
