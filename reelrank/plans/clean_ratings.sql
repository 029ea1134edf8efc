-- Clean ratings: valid three-field lines with a decimal rating and digits-only votes.
WITH data AS (
    SELECT line, string_split(line, chr(9)) AS p FROM title_ratings
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), win AS (
    SELECT p[1] AS id, max(line) AS line FROM data
    WHERE len(p) = 3 AND p[1] <> ''
      AND regexp_full_match(p[2], '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)')
      AND regexp_full_match(p[3], '[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
    GROUP BY p[1]
)
SELECT id AS title_id, CAST(string_split(line, chr(9))[2] AS DOUBLE) AS average_rating,
       CAST(string_split(line, chr(9))[3] AS INTEGER) AS num_votes
FROM win
