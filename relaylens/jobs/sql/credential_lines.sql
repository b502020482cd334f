-- The header and entry lines of the sections that count, with the last entry of each key.
WITH space AS (SELECT '[\t-\r\x{1c}-\x{1f}\x{85}\pZ]' AS class),
cut AS (SELECT file_id, regexp_split_to_array(text, '\r\n|\n|\r') AS lines FROM profile_files),
numbered AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM cut
),
placed AS (
    SELECT *, starts_with(line, '[') AS is_header,
           max(line_no) FILTER (starts_with(line, '[')) OVER above AS header_no,
           arg_max(line, line_no) FILTER (starts_with(line, '[')) OVER above AS header
    FROM numbered
    WINDOW above AS (PARTITION BY file_id ORDER BY line_no)
),
parsed AS (
    SELECT file_id, line_no, header_no,
           regexp_replace(regexp_replace(header[2:], class || '+$', ''), '\]$', '') AS section,
           CASE WHEN NOT is_header THEN regexp_replace(
               split_part(line, '=', 1), '^' || class || '+|' || class || '+$', '', 'g'
           ) END AS key,
           CASE WHEN NOT is_header THEN regexp_replace(
               line[strpos(line, '=') + 1:], '^' || class || '+|' || class || '+$', '', 'g'
           ) END AS value
    FROM placed, space
    WHERE is_header OR contains(line, '=')
),
last_sections AS (
    SELECT * FROM parsed
    QUALIFY header_no IS NOT DISTINCT FROM max(header_no) OVER (PARTITION BY file_id, section)
)
SELECT file_id, section, key, value FROM last_sections
QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, section, key)
