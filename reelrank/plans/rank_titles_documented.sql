-- Documented vote-weighted top 20 movies: clean reading, one baseline per type.
WITH title_lines AS (
    SELECT line, string_split(line, chr(9)) AS p FROM title_basics
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), title_win AS (
    SELECT p[1] AS id, max(line) AS line FROM title_lines
    WHERE len(p) = 9 AND p[1] <> '' GROUP BY p[1]
), titles AS (
    SELECT id AS title_id, string_split(line, chr(9))[2] AS title_type,
           nullif(nullif(string_split(line, chr(9))[3], '\N'), '') AS primary_title
    FROM title_win
), rating_lines AS (
    SELECT line, string_split(line, chr(9)) AS p FROM title_ratings
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), rating_win AS (
    SELECT p[1] AS id, max(line) AS line FROM rating_lines
    WHERE len(p) = 3 AND p[1] <> ''
      AND regexp_full_match(p[2], '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)')
      AND regexp_full_match(p[3], '[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
    GROUP BY p[1]
), ratings AS (
    SELECT id AS title_id, CAST(string_split(line, chr(9))[2] AS DOUBLE) AS average_rating,
           CAST(string_split(line, chr(9))[3] AS INTEGER) AS num_votes
    FROM rating_win
), eligible AS (
    SELECT t.title_id, t.title_type, t.primary_title, r.average_rating, r.num_votes
    FROM titles t JOIN ratings r ON t.title_id = r.title_id
    WHERE t.title_type = 'movie' AND r.num_votes > 50
), based AS (
    SELECT *, avg(num_votes) OVER (PARTITION BY title_type) AS raw_base FROM eligible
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
)
SELECT CAST(rank AS INTEGER) AS rank, title_id, primary_title, average_rating, num_votes,
       baseline, score
FROM (SELECT *, row_number() OVER (ORDER BY score DESC, title_id) AS rank FROM final)
WHERE rank <= 20
