-- Per genre of valid titles: titles, rated titles, mean rating and total votes.
WITH tl AS (
    SELECT line, string_split(line, chr(9)) AS p FROM title_basics
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), tw AS (
    SELECT p[1] AS id, max(line) AS line FROM tl WHERE len(p) = 9 AND p[1] <> '' GROUP BY p[1]
), titles AS (
    SELECT id AS title_id, CASE WHEN p[9] IN ('\N', '') THEN NULL
             ELSE list_distinct(list_filter(string_split(p[9], ','), lambda x: x <> '')) END AS genres
    FROM (SELECT id, string_split(line, chr(9)) AS p FROM tw)
), rl AS (
    SELECT line, string_split(line, chr(9)) AS p FROM title_ratings
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), rw AS (
    SELECT p[1] AS id, max(line) AS line FROM rl
    WHERE len(p) = 3 AND p[1] <> ''
      AND regexp_full_match(p[2], '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)')
      AND regexp_full_match(p[3], '[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
    GROUP BY p[1]
), ratings AS (
    SELECT id AS title_id, CAST(string_split(line, chr(9))[2] AS DOUBLE) AS average_rating,
           CAST(string_split(line, chr(9))[3] AS INTEGER) AS num_votes
    FROM rw
), g AS (
    SELECT t.title_id, unnest(t.genres) AS genre, r.average_rating, r.num_votes
    FROM titles t LEFT JOIN ratings r USING (title_id) WHERE t.genres IS NOT NULL
)
SELECT genre, count(*) AS titles, count(average_rating) AS rated_titles,
       avg(average_rating) AS mean_rating, CAST(sum(num_votes) AS BIGINT) AS total_votes
FROM g GROUP BY genre
