WITH cut AS (SELECT *, regexp_split_to_array(text, '\r\n|\n|\r') AS lines FROM profile_files),
numbered AS (
    SELECT file_id, home_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no,
           len(lines) AS n_lines
    FROM cut
)
SELECT file_id, home_id, line_no,
       CASE WHEN line LIKE '[%]' AND line_no < n_lines THEN NULL
            WHEN line LIKE '[%' THEN 'misread_header'
            WHEN line LIKE '%=%=%' THEN 'several_equals_signs'
            WHEN line LIKE '%=%'
                 AND NOT bool_or(line LIKE '[%') OVER (PARTITION BY file_id ORDER BY line_no)
                THEN 'entry_before_section'
            WHEN regexp_matches(line, '^[ \t\x{feff}]+\[') THEN 'hidden_header' END AS fault,
       fault IN ('several_equals_signs', 'entry_before_section') AS fatal
FROM numbered
QUALIFY fault IS NOT NULL
