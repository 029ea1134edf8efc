-- Literal titles: comma cut, Java-style split, '' pads, genres wrapped whole.
WITH data AS (
    SELECT string_split(rtrim(split_part(line, ',', 1), chr(9)), chr(9)) AS p FROM title_basics
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
)
SELECT p[1] AS title_id, coalesce(p[2], '') AS title_type, coalesce(p[3], '') AS primary_title,
       coalesce(p[4], '') AS original_title, coalesce(p[5], '') AS is_adult,
       coalesce(p[6], '') AS start_year, coalesce(p[7], '') AS end_year,
       coalesce(p[8], '') AS runtime_minutes, [coalesce(p[9], '')] AS genres
FROM data WHERE len(p) <= 9
