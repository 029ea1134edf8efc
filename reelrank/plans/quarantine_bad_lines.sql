-- Every data line occurrence the clean reading rejects, with the first failing check.
WITH all_lines AS (
    SELECT 'title_basics' AS table_name, 9 AS fields, line FROM title_basics
    UNION ALL SELECT 'title_ratings', 3, line FROM title_ratings
    UNION ALL SELECT 'title_crew', 3, line FROM title_crew
    UNION ALL SELECT 'name_basics', 6, line FROM name_basics
), data AS (
    SELECT table_name, fields, line, string_split(line, chr(9)) AS p FROM all_lines
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), judged AS (
    SELECT table_name, line, CASE
        WHEN len(p) < fields THEN 'too_few_fields'
        WHEN len(p) > fields THEN 'too_many_fields'
        WHEN p[1] = '' THEN 'empty_id'
        WHEN table_name = 'title_ratings'
             AND NOT regexp_full_match(p[2], '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN 'bad_rating'
        WHEN table_name = 'title_ratings'
             AND NOT (regexp_full_match(p[3], '[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL)
             THEN 'bad_votes'
        END AS reason
    FROM data
)
SELECT table_name, line, reason FROM judged WHERE reason IS NOT NULL
