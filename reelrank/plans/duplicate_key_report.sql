-- Ids with several different valid lines.
WITH 
all_valid AS (
    SELECT 'title_basics' AS table_name, 9 AS fields, line FROM title_basics
    UNION ALL SELECT 'title_ratings', 3, line FROM title_ratings
    UNION ALL SELECT 'title_crew', 3, line FROM title_crew
    UNION ALL SELECT 'name_basics', 6, line FROM name_basics
), v AS (
    SELECT table_name, fields, string_split(line, chr(9)) AS p, line FROM all_valid
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), ok AS (
    SELECT table_name, p[1] AS id, line FROM v
    WHERE len(p) = fields AND p[1] <> ''
      AND (table_name <> 'title_ratings' OR (
           regexp_full_match(p[2], '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)')
           AND regexp_full_match(p[3], '[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL))
)
SELECT table_name, id, count(DISTINCT line) AS variants, count(*) AS occurrences
FROM ok GROUP BY table_name, id HAVING count(DISTINCT line) > 1
