-- Clean ratings whose text is not d.d or 10.0 within 1 to 10.
WITH r_lines AS (
    SELECT line, string_split(line, chr(9)) AS p FROM title_ratings
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), r_win AS (
    SELECT p[1] AS id, max(line) AS line FROM r_lines
    WHERE len(p) = 3 AND p[1] <> ''
      AND regexp_full_match(p[2], '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)')
      AND regexp_full_match(p[3], '[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
    GROUP BY p[1]
), ratings AS (
    SELECT id AS title_id, CAST(string_split(line, chr(9))[2] AS DOUBLE) AS average_rating,
           CAST(string_split(line, chr(9))[3] AS INTEGER) AS num_votes,
           string_split(line, chr(9))[2] AS rating_text
    FROM r_win
)
SELECT title_id, rating_text, num_votes FROM ratings
WHERE NOT (regexp_full_match(rating_text, '([0-9]\.[0-9]|10\.0)')
           AND CAST(rating_text AS DOUBLE) BETWEEN 1.0 AND 10.0)
