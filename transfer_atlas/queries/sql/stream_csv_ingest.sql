SELECT lines.file_name,
       count(*) FILTER (judged.line_no IS NULL) AS skipped,
       count(reason) AS rejected,
       count(judged.line_no) FILTER (reason IS NULL AND category IS DISTINCT FROM 'Amparo Básico')
           AS other_category,
       count(*) FILTER (reason IS NULL AND category = 'Amparo Básico') AS loaded
FROM indicator_csv lines
LEFT JOIN {judged_lines} judged ON judged.line_no = lines.line_no
GROUP BY lines.file_name
