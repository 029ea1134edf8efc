-- Each title's winning daily row with the greatest dump day on or before 2026-12-15.
WITH parsed AS (
    SELECT DISTINCT dump_day, loaded_at, line, string_split(line, chr(9)) AS p FROM ratings_daily
    WHERE dump_day <= DATE '2026-12-15'
), usable AS (
    SELECT dump_day, loaded_at, line, p[1] AS title_id, CAST(p[2] AS DOUBLE) AS average_rating,
           CAST(p[3] AS INTEGER) AS num_votes
    FROM parsed
    WHERE len(p) = 3 AND regexp_full_match(p[2], '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)')
      AND regexp_full_match(p[3], '[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
)
SELECT title_id, dump_day, average_rating, num_votes FROM (
    SELECT *, row_number() OVER (PARTITION BY title_id
                                 ORDER BY dump_day DESC, loaded_at DESC, line DESC) AS k
    FROM usable) WHERE k = 1
