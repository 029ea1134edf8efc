-- Literal ratings: comma cut, Java-style split, pads for short lines, numbers trimmed.
WITH data AS (
    SELECT string_split(rtrim(split_part(line, ',', 1), chr(9)), chr(9)) AS p FROM title_ratings
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
)
SELECT p[1] AS title_id,
       CASE WHEN p[2] IS NULL THEN 0.0 ELSE TRY_CAST(trim(p[2]) AS DOUBLE) END AS average_rating,
       CASE WHEN p[3] IS NULL THEN 0 ELSE TRY_CAST(trim(p[3]) AS INTEGER) END AS num_votes
FROM data
WHERE len(p) <= 3
  AND (p[2] IS NULL OR regexp_full_match(trim(p[2]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
  AND (p[3] IS NULL OR (regexp_full_match(trim(p[3]), '[+-]?[0-9]+')
                        AND TRY_CAST(trim(p[3]) AS INTEGER) IS NOT NULL))
