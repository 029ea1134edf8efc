-- The documented top 10 movies re-ranked for every dump day with ratings as of that day.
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
kept AS (
    SELECT title_id, dump_day, average_rating, num_votes FROM (
        SELECT *, row_number() OVER (PARTITION BY title_id, dump_day
                                     ORDER BY loaded_at DESC, line DESC) AS k
        FROM (SELECT dump_day, loaded_at, line, string_split(line, chr(9))[1] AS title_id,
                     CAST(string_split(line, chr(9))[2] AS DOUBLE) AS average_rating,
                     CAST(string_split(line, chr(9))[3] AS INTEGER) AS num_votes
              FROM ratings_daily
              WHERE len(string_split(line, chr(9))) = 3
                AND regexp_full_match(string_split(line, chr(9))[2], '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)')
                AND regexp_full_match(string_split(line, chr(9))[3], '[0-9]+')
                AND TRY_CAST(string_split(line, chr(9))[3] AS INTEGER) IS NOT NULL))
    WHERE k = 1
)
, days AS (SELECT DISTINCT dump_day AS d FROM ratings_daily)
, daily_asof AS (
    SELECT days.d, k.title_id, arg_max(k.average_rating, k.dump_day) AS average_rating,
           arg_max(k.num_votes, k.dump_day) AS num_votes
    FROM days JOIN kept k ON k.dump_day <= days.d GROUP BY days.d, k.title_id
), merged AS (
    SELECT coalesce(a.d, b.d) AS d, coalesce(a.title_id, b.title_id) AS title_id,
           CASE WHEN a.title_id IS NOT NULL THEN a.average_rating ELSE b.average_rating END AS average_rating,
           CASE WHEN a.title_id IS NOT NULL THEN a.num_votes ELSE b.num_votes END AS num_votes
    FROM daily_asof a
    FULL OUTER JOIN (SELECT days.d, r.* FROM days, ratings r) b
      ON a.d = b.d AND a.title_id = b.title_id
), eligible AS (
    SELECT m.* FROM merged m JOIN titles t USING (title_id)
    WHERE t.title_type = 'movie' AND m.num_votes > 50
), based AS (
    SELECT *, avg(num_votes) OVER (PARTITION BY d) AS raw_base FROM eligible
), rounded AS (
    SELECT *, (floor(raw_base * 100) + CASE
                 WHEN raw_base > (2 * floor(raw_base * 100) + 1) / 200 THEN 1
                 WHEN raw_base < (2 * floor(raw_base * 100) + 1) / 200 THEN 0
                 ELSE floor(raw_base * 100) % 2 END) / 100 AS baseline
    FROM based
), raw_scored AS (SELECT *, num_votes / baseline * average_rating AS raw_score FROM rounded)
, scored_days AS (
    SELECT *, (floor(raw_score * 100) + CASE
                 WHEN raw_score > (2 * floor(raw_score * 100) + 1) / 200 THEN 1
                 WHEN raw_score < (2 * floor(raw_score * 100) + 1) / 200 THEN 0
                 ELSE floor(raw_score * 100) % 2 END) / 100 AS score
    FROM raw_scored
)
SELECT d AS dump_day, CAST(rank AS INTEGER) AS rank, title_id, score, baseline FROM (
    SELECT *, row_number() OVER (PARTITION BY d ORDER BY score DESC, title_id) AS rank
    FROM scored_days) WHERE rank <= 10
