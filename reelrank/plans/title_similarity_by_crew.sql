-- Top 5 other titles by Jaccard similarity of crew sets (all sharing pairs listed).
WITH c_lines AS (
    SELECT line, string_split(line, chr(9)) AS p FROM title_crew
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), c_win AS (
    SELECT p[1] AS id, max(line) AS line FROM c_lines WHERE len(p) = 3 AND p[1] <> '' GROUP BY p[1]
), crew AS (
    SELECT id AS title_id, CASE WHEN p[2] IN ('\N', '') THEN NULL ELSE list_filter(string_split(p[2], ','), lambda x: x <> '') END AS directors, CASE WHEN p[3] IN ('\N', '') THEN NULL ELSE list_filter(string_split(p[3], ','), lambda x: x <> '') END AS writers
    FROM (SELECT id, string_split(line, chr(9)) AS p FROM c_win)
)
, sets AS (
    SELECT title_id, list_distinct(list_concat(coalesce(directors, []), coalesce(writers, []))) AS s
    FROM crew
), m AS (SELECT title_id, unnest(s) AS person FROM sets WHERE len(s) > 0)
, pairs AS (SELECT DISTINCT a.title_id AS t, b.title_id AS u FROM m a JOIN m b
            ON a.person = b.person AND a.title_id <> b.title_id)
, scored AS (
    SELECT t, u, len(list_filter(sa.s, lambda x: list_contains(sb.s, x))) AS inter,
           len(sa.s) + len(sb.s) AS total
    FROM pairs JOIN sets sa ON sa.title_id = t JOIN sets sb ON sb.title_id = u)
SELECT t AS title_id, CAST(rank AS INTEGER) AS rank, u AS other_id, similarity FROM (
    SELECT t, u, inter / (total - inter) AS similarity,
           row_number() OVER (PARTITION BY t ORDER BY inter / (total - inter) DESC, u) AS rank
    FROM scored) WHERE rank <= 5
