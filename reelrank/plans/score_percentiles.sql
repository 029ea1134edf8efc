-- Share of eligible movies with a strictly lower documented score.
WITH t_lines AS (
    SELECT line, string_split(line, chr(9)) AS p FROM title_basics
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), t_win AS (
    SELECT p[1] AS id, max(line) AS line FROM t_lines WHERE len(p) = 9 AND p[1] <> '' GROUP BY p[1]
), titles AS (
    SELECT id AS title_id, nullif(nullif(p[2], '\N'), '') AS title_type, nullif(nullif(p[3], '\N'), '') AS primary_title,
           nullif(nullif(p[4], '\N'), '') AS original_title, nullif(nullif(p[5], '\N'), '') AS is_adult, nullif(nullif(p[6], '\N'), '') AS start_year,
           nullif(nullif(p[7], '\N'), '') AS end_year, nullif(nullif(p[8], '\N'), '') AS runtime_minutes, CASE WHEN p[9] IN ('\N', '') THEN NULL ELSE list_filter(string_split(p[9], ','), lambda x: x <> '') END AS genres
    FROM (SELECT id, string_split(line, chr(9)) AS p FROM t_win)
),
r_lines AS (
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
),
eligible AS (
    SELECT t.title_id, t.title_type, t.primary_title, t.genres, r.average_rating, r.num_votes
    FROM titles t JOIN ratings r USING (title_id)
    WHERE t.title_type = 'movie' AND r.num_votes > 50
), based AS (
    SELECT *, avg(num_votes) OVER (PARTITION BY title_type) AS raw_base FROM eligible
), rounded AS (
    SELECT *, (floor(raw_base * 100) + CASE
                 WHEN raw_base > (2 * floor(raw_base * 100) + 1) / 200 THEN 1
                 WHEN raw_base < (2 * floor(raw_base * 100) + 1) / 200 THEN 0
                 ELSE floor(raw_base * 100) % 2 END) / 100 AS baseline
    FROM based
), raw_scored AS (
    SELECT *, num_votes / baseline * average_rating AS raw_score FROM rounded
), scored AS (
    SELECT *, (floor(raw_score * 100) + CASE
                 WHEN raw_score > (2 * floor(raw_score * 100) + 1) / 200 THEN 1
                 WHEN raw_score < (2 * floor(raw_score * 100) + 1) / 200 THEN 0
                 ELSE floor(raw_score * 100) % 2 END) / 100 AS score
    FROM raw_scored
)
SELECT title_id, score,
       CASE WHEN count(*) OVER () <= 1 THEN 0.0
            ELSE (rank() OVER (ORDER BY score) - 1) / (count(*) OVER () - 1) END AS pct
FROM scored
