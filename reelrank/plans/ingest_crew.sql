-- Literal crew: comma cut, each credit field kept as one id text.
WITH data AS (
    SELECT string_split(rtrim(split_part(line, ',', 1), chr(9)), chr(9)) AS p FROM title_crew
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
)
SELECT p[1] AS title_id, coalesce(p[2], '') AS directors, coalesce(p[3], '') AS writers
FROM data WHERE len(p) <= 3
