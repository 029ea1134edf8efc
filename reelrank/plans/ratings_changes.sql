-- Day-over-day changes of each title's winning daily row.
WITH parsed AS (
    SELECT DISTINCT dump_day, loaded_at, line, string_split(line, chr(9)) AS p FROM ratings_daily
), usable AS (
    SELECT dump_day, loaded_at, line, p[1] AS title_id, CAST(p[2] AS DOUBLE) AS average_rating,
           CAST(p[3] AS INTEGER) AS num_votes
    FROM parsed
    WHERE len(p) = 3 AND regexp_full_match(p[2], '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)')
      AND regexp_full_match(p[3], '[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
), kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY title_id, dump_day
                                     ORDER BY loaded_at DESC, line DESC) AS k
        FROM usable) WHERE k = 1
), lagged AS (
    SELECT title_id, dump_day, num_votes, average_rating,
           lag(num_votes) OVER (PARTITION BY title_id ORDER BY dump_day) AS prev_votes,
           lag(average_rating) OVER (PARTITION BY title_id ORDER BY dump_day) AS prev_rating
    FROM kept
)
SELECT title_id, dump_day, num_votes, CAST(num_votes - prev_votes AS INTEGER) AS votes_delta,
       average_rating,
       CASE WHEN prev_rating IS NULL THEN NULL ELSE
         (floor((average_rating - prev_rating) * 10) + CASE
            WHEN (average_rating - prev_rating) > (2 * floor((average_rating - prev_rating) * 10) + 1) / 20 THEN 1
            WHEN (average_rating - prev_rating) < (2 * floor((average_rating - prev_rating) * 10) + 1) / 20 THEN 0
            ELSE floor((average_rating - prev_rating) * 10) % 2 END) / 10 END AS rating_delta
FROM lagged
