-- Per dump and field position: absent, \N, empty, padded and distinct values.
WITH 
all_lines AS (
    SELECT 'title_basics' AS table_name, 9 AS fields, line FROM title_basics
    UNION ALL SELECT 'title_ratings', 3, line FROM title_ratings
    UNION ALL SELECT 'title_crew', 3, line FROM title_crew
    UNION ALL SELECT 'name_basics', 6, line FROM name_basics
), v AS (
    SELECT table_name, fields, string_split(line, chr(9)) AS p FROM all_lines
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), cells AS (
    SELECT table_name, CAST(pos AS INTEGER) AS position, p[pos] AS value
    FROM v, LATERAL (SELECT unnest(range(1, fields + 1)) AS pos)
)
SELECT table_name, position, count(*) FILTER (WHERE value IS NULL) AS absent,
       count(*) FILTER (WHERE value = '\N') AS null_marker,
       count(*) FILTER (WHERE value = '') AS empty,
       count(*) FILTER (WHERE regexp_matches(value, '^\s|\s$')) AS spaced,
       count(DISTINCT value) AS distinct_values
FROM cells GROUP BY table_name, position
