-- Data, header and blank lines per dump.
WITH all_lines AS (
    SELECT 'title_basics' AS table_name, line FROM title_basics
    UNION ALL SELECT 'title_ratings', line FROM title_ratings
    UNION ALL SELECT 'title_crew', line FROM title_crew
    UNION ALL SELECT 'name_basics', line FROM name_basics
)
SELECT table_name,
       count(*) FILTER (WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')) AS data_lines,
       count(*) FILTER (WHERE line <> '' AND split_part(line, chr(9), 1) IN ('tconst', 'nconst')) AS header_lines,
       count(*) FILTER (WHERE line = '') AS blank_lines
FROM all_lines GROUP BY table_name
