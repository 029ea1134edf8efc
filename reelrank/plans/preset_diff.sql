-- Ranks of each title in the literal and the documented top-20 movies.
WITH title_lines AS (
    SELECT string_split(rtrim(split_part(line, ',', 1), chr(9)), chr(9)) AS p
    FROM title_basics
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), titles AS (
    SELECT p[1] AS title_id, coalesce(p[2], '') AS title_type, coalesce(p[3], '') AS primary_title
    FROM title_lines WHERE len(p) <= 9
), rating_lines AS (
    SELECT string_split(rtrim(split_part(line, ',', 1), chr(9)), chr(9)) AS p
    FROM title_ratings
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), ratings AS (
    SELECT p[1] AS title_id,
           CASE WHEN p[2] IS NULL THEN 0.0 ELSE TRY_CAST(trim(p[2]) AS DOUBLE) END AS average_rating,
           CASE WHEN p[3] IS NULL THEN 0 ELSE TRY_CAST(trim(p[3]) AS INTEGER) END AS num_votes
    FROM rating_lines
    WHERE len(p) <= 3
      AND (p[2] IS NULL OR regexp_full_match(trim(p[2]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      AND (p[3] IS NULL OR (regexp_full_match(trim(p[3]), '[+-]?[0-9]+')
                            AND TRY_CAST(trim(p[3]) AS INTEGER) IS NOT NULL))
), eligible AS (
    SELECT t.title_id, t.title_type, t.primary_title, r.average_rating, r.num_votes
    FROM titles t JOIN ratings r ON t.title_id = r.title_id
    WHERE t.title_type = 'movie' AND r.num_votes > 50
), based AS (
    SELECT *, avg(num_votes) OVER (PARTITION BY title_type ORDER BY average_rating
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS raw_base
    FROM eligible
), rounded AS (
    SELECT *, (floor(raw_base * 100) + CASE
                 WHEN raw_base > (2 * floor(raw_base * 100) + 1) / 200 THEN 1
                 WHEN raw_base < (2 * floor(raw_base * 100) + 1) / 200 THEN 0
                 ELSE floor(raw_base * 100) % 2 END) / 100 AS baseline
    FROM based
), scored AS (
    SELECT *, num_votes / baseline * average_rating AS raw_score FROM rounded
), final AS (
    SELECT *, (floor(raw_score * 100) + CASE
                 WHEN raw_score > (2 * floor(raw_score * 100) + 1) / 200 THEN 1
                 WHEN raw_score < (2 * floor(raw_score * 100) + 1) / 200 THEN 0
                 ELSE floor(raw_score * 100) % 2 END) / 100 AS score
    FROM scored
), d_title_lines AS (
    SELECT line, string_split(line, chr(9)) AS p FROM title_basics
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), d_title_win AS (
    SELECT p[1] AS id, max(line) AS line FROM d_title_lines
    WHERE len(p) = 9 AND p[1] <> '' GROUP BY p[1]
), d_titles AS (
    SELECT id AS title_id, string_split(line, chr(9))[2] AS title_type,
           nullif(nullif(string_split(line, chr(9))[3], '\N'), '') AS primary_title
    FROM d_title_win
), d_rating_lines AS (
    SELECT line, string_split(line, chr(9)) AS p FROM title_ratings
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), d_rating_win AS (
    SELECT p[1] AS id, max(line) AS line FROM d_rating_lines
    WHERE len(p) = 3 AND p[1] <> ''
      AND regexp_full_match(p[2], '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)')
      AND regexp_full_match(p[3], '[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
    GROUP BY p[1]
), d_ratings AS (
    SELECT id AS title_id, CAST(string_split(line, chr(9))[2] AS DOUBLE) AS average_rating,
           CAST(string_split(line, chr(9))[3] AS INTEGER) AS num_votes
    FROM d_rating_win
), d_eligible AS (
    SELECT t.title_id, t.title_type, t.primary_title, r.average_rating, r.num_votes
    FROM d_titles t JOIN d_ratings r ON t.title_id = r.title_id
    WHERE t.title_type = 'movie' AND r.num_votes > 50
), d_based AS (
    SELECT *, avg(num_votes) OVER (PARTITION BY title_type) AS raw_base FROM d_eligible
), d_rounded AS (
    SELECT *, (floor(raw_base * 100) + CASE
                 WHEN raw_base > (2 * floor(raw_base * 100) + 1) / 200 THEN 1
                 WHEN raw_base < (2 * floor(raw_base * 100) + 1) / 200 THEN 0
                 ELSE floor(raw_base * 100) % 2 END) / 100 AS baseline
    FROM d_based
), d_scored AS (
    SELECT *, num_votes / baseline * average_rating AS raw_score FROM d_rounded
), d_final AS (
    SELECT *, (floor(raw_score * 100) + CASE
                 WHEN raw_score > (2 * floor(raw_score * 100) + 1) / 200 THEN 1
                 WHEN raw_score < (2 * floor(raw_score * 100) + 1) / 200 THEN 0
                 ELSE floor(raw_score * 100) % 2 END) / 100 AS score
    FROM d_scored
), coded AS (
    SELECT CAST(rank AS INTEGER) AS rank, title_id, primary_title, average_rating, num_votes,
           baseline, score
    FROM (SELECT *, row_number() OVER (ORDER BY score DESC, title_id, primary_title) AS rank FROM final)
    WHERE rank <= 20
), documented AS (
    SELECT CAST(rank AS INTEGER) AS rank, title_id, primary_title, average_rating, num_votes,
           baseline, score
    FROM (SELECT *, row_number() OVER (ORDER BY score DESC, title_id) AS rank FROM d_final)
    WHERE rank <= 20
)
SELECT coalesce(c.title_id, d.title_id) AS title_id, c.coded_rank, d.rank AS documented_rank
FROM (SELECT title_id, min(rank) AS coded_rank FROM coded GROUP BY title_id) c
FULL OUTER JOIN documented d ON c.title_id = d.title_id
