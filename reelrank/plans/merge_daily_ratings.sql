-- Base ratings upserted with each title's latest winning daily row.
WITH base_lines AS (
    SELECT line, string_split(line, chr(9)) AS p FROM title_ratings
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), base_win AS (
    SELECT p[1] AS id, max(line) AS line FROM base_lines
    WHERE len(p) = 3 AND p[1] <> ''
      AND regexp_full_match(p[2], '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)')
      AND regexp_full_match(p[3], '[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
    GROUP BY p[1]
), base AS (
    SELECT id AS title_id, CAST(string_split(line, chr(9))[2] AS DOUBLE) AS average_rating,
           CAST(string_split(line, chr(9))[3] AS INTEGER) AS num_votes
    FROM base_win
), parsed AS (
    SELECT DISTINCT dump_day, loaded_at, line, string_split(line, chr(9)) AS p FROM ratings_daily
), usable AS (
    SELECT dump_day, loaded_at, line, p[1] AS title_id, CAST(p[2] AS DOUBLE) AS average_rating,
           CAST(p[3] AS INTEGER) AS num_votes
    FROM parsed
    WHERE len(p) = 3 AND regexp_full_match(p[2], '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)')
      AND regexp_full_match(p[3], '[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY title_id
                                     ORDER BY dump_day DESC, loaded_at DESC, line DESC) AS k
        FROM usable) WHERE k = 1
)
SELECT coalesce(l.title_id, b.title_id) AS title_id,
       CASE WHEN l.title_id IS NOT NULL THEN l.average_rating ELSE b.average_rating END AS average_rating,
       CASE WHEN l.title_id IS NOT NULL THEN l.num_votes ELSE b.num_votes END AS num_votes,
       l.dump_day AS as_of
FROM base b FULL OUTER JOIN latest l ON b.title_id = l.title_id
