-- Literal running baseline per title type and rating value over eligible title lines.
WITH t_lines AS (
    SELECT string_split(rtrim(split_part(line, ',', 1), chr(9)), chr(9)) AS p FROM title_basics
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), titles AS (
    SELECT p[1] AS title_id, coalesce(p[2], '') AS title_type FROM t_lines WHERE len(p) <= 9
), r_lines AS (
    SELECT string_split(rtrim(split_part(line, ',', 1), chr(9)), chr(9)) AS p FROM title_ratings
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), ratings AS (
    SELECT p[1] AS title_id,
           CASE WHEN p[2] IS NULL THEN 0.0 ELSE TRY_CAST(trim(p[2]) AS DOUBLE) END AS average_rating,
           CASE WHEN p[3] IS NULL THEN 0 ELSE TRY_CAST(trim(p[3]) AS INTEGER) END AS num_votes
    FROM r_lines
    WHERE len(p) <= 3
      AND (p[2] IS NULL OR regexp_full_match(trim(p[2]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      AND (p[3] IS NULL OR (regexp_full_match(trim(p[3]), '[+-]?[0-9]+')
                            AND TRY_CAST(trim(p[3]) AS INTEGER) IS NOT NULL))
), eligible AS (
    SELECT t.title_type, r.average_rating, r.num_votes
    FROM titles t JOIN ratings r USING (title_id) WHERE r.num_votes > 50
), per_value AS (
    SELECT title_type, average_rating, count(*) AS titles, sum(num_votes) AS votes
    FROM eligible GROUP BY title_type, average_rating
), cumulative AS (
    SELECT title_type, average_rating, titles,
           sum(votes) OVER w / sum(titles) OVER w AS raw_base
    FROM per_value
    WINDOW w AS (PARTITION BY title_type ORDER BY average_rating
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT title_type, average_rating, titles,
       (floor(raw_base * 100) + CASE
          WHEN raw_base > (2 * floor(raw_base * 100) + 1) / 200 THEN 1
          WHEN raw_base < (2 * floor(raw_base * 100) + 1) / 200 THEN 0
          ELSE floor(raw_base * 100) % 2 END) / 100 AS baseline
FROM cumulative
