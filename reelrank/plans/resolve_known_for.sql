-- Literal known-for lookup per kept top-20 movie (NULL when nothing matches).
WITH t_lines AS (
    SELECT string_split(rtrim(split_part(line, ',', 1), chr(9)), chr(9)) AS p FROM title_basics
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), titles AS (
    SELECT p[1] AS title_id, coalesce(p[2], '') AS title_type, coalesce(p[3], '') AS primary_title,
           coalesce(p[4], '') AS original_title, coalesce(p[5], '') AS is_adult,
           coalesce(p[6], '') AS start_year, coalesce(p[8], '') AS runtime_minutes,
           coalesce(p[9], '') AS genres_text
    FROM t_lines WHERE len(p) <= 9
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
), c_lines AS (
    SELECT string_split(rtrim(split_part(line, ',', 1), chr(9)), chr(9)) AS p FROM title_crew
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), crew AS (
    SELECT p[1] AS title_id, coalesce(p[2], '') AS directors, coalesce(p[3], '') AS writers
    FROM c_lines WHERE len(p) <= 3
), n_lines AS (
    SELECT string_split(rtrim(split_part(line, ',', 1), chr(9)), chr(9)) AS p FROM name_basics
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), people AS (
    SELECT p[1] AS person_id, coalesce(p[2], '') AS name, coalesce(p[6], '') AS known_text
    FROM n_lines WHERE len(p) <= 6
), eligible AS (
    SELECT t.*, r.average_rating, r.num_votes FROM titles t JOIN ratings r USING (title_id)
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
), raw_scored AS (
    SELECT *, num_votes / baseline * average_rating AS raw_score FROM rounded
), scored AS (
    SELECT *, (floor(raw_score * 100) + CASE
                 WHEN raw_score > (2 * floor(raw_score * 100) + 1) / 200 THEN 1
                 WHEN raw_score < (2 * floor(raw_score * 100) + 1) / 200 THEN 0
                 ELSE floor(raw_score * 100) % 2 END) / 100 AS score
    FROM raw_scored
), top AS (
    SELECT * FROM (SELECT *, row_number() OVER (ORDER BY score DESC, title_id, primary_title) AS rank
                   FROM scored) WHERE rank <= 20
), kept AS (
    SELECT top.*, c.directors, c.writers FROM top JOIN crew c USING (title_id)
), named AS (
    SELECT k.*, d.name AS director_name, d.known_text AS d_known,
           w.name AS writer_name, w.known_text AS w_known
    FROM kept k LEFT JOIN people d ON d.person_id = k.directors
                LEFT JOIN people w ON w.person_id = k.writers
), wk AS (
    SELECT a.title_id, string_agg(b.primary_title, ' , ' ORDER BY b.title_id, b.primary_title) AS known
    FROM named a JOIN named b ON contains(a.w_known, b.title_id)
    WHERE a.w_known IS NOT NULL AND a.w_known <> '' GROUP BY a.title_id
), dk AS (
    SELECT a.title_id, string_agg(b.primary_title, ' , ' ORDER BY b.title_id, b.primary_title) AS known
    FROM named a JOIN named b ON contains(a.d_known, b.title_id)
    WHERE a.d_known IS NOT NULL AND a.d_known <> '' GROUP BY a.title_id
)
SELECT DISTINCT CAST(n.rank AS INTEGER) AS rank, n.title_id, wk.known AS writer_known_for,
       dk.known AS director_known_for
FROM named n LEFT JOIN wk ON wk.title_id = n.title_id LEFT JOIN dk ON dk.title_id = n.title_id
