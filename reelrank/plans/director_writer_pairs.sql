-- Director and writer pairs of different ids on at least 2 titles.
WITH c_lines AS (
    SELECT line, string_split(line, chr(9)) AS p FROM title_crew
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), c_win AS (
    SELECT p[1] AS id, max(line) AS line FROM c_lines WHERE len(p) = 3 AND p[1] <> '' GROUP BY p[1]
), crew AS (
    SELECT id AS title_id, CASE WHEN p[2] IN ('\N', '') THEN NULL ELSE list_filter(string_split(p[2], ','), lambda x: x <> '') END AS directors, CASE WHEN p[3] IN ('\N', '') THEN NULL ELSE list_filter(string_split(p[3], ','), lambda x: x <> '') END AS writers
    FROM (SELECT id, string_split(line, chr(9)) AS p FROM c_win)
)
, pairs AS (
    SELECT DISTINCT title_id, d AS director_id, w AS writer_id
    FROM (SELECT title_id, unnest(directors) AS d, writers FROM crew
          WHERE directors IS NOT NULL AND writers IS NOT NULL),
         LATERAL (SELECT unnest(writers) AS w)
)
SELECT director_id, writer_id, count(*) AS titles FROM pairs
WHERE director_id <> writer_id GROUP BY director_id, writer_id HAVING count(*) >= 2
