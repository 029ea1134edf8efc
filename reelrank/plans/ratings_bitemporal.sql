-- What was believed about each day's rating, at every moment at which a row of its title landed.
WITH parsed AS (
    SELECT DISTINCT dump_day, loaded_at, line, string_split(line, chr(9)) AS p FROM ratings_daily
), usable AS (
    SELECT dump_day, loaded_at, line, p[1] AS title_id, CAST(p[2] AS DOUBLE) AS average_rating, CAST(p[3] AS INTEGER) AS num_votes
    FROM parsed
    WHERE len(p) = 3 AND regexp_full_match(p[2], '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)')
      AND regexp_full_match(p[3], '[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
), moments AS (
    SELECT DISTINCT title_id, loaded_at AS k FROM usable
), believed AS (
    SELECT u.title_id, u.dump_day, m.k, u.average_rating, u.num_votes
    FROM moments m JOIN usable u ON u.title_id = m.title_id AND u.loaded_at <= m.k
    QUALIFY row_number() OVER (PARTITION BY u.title_id, u.dump_day, m.k ORDER BY u.loaded_at DESC, u.line DESC) = 1
), spans AS (
    SELECT *, lead(dump_day) OVER (PARTITION BY title_id, k ORDER BY dump_day) AS valid_to FROM believed
), marked AS (
    SELECT *, lag(struct_pack(a := valid_to, b := average_rating, c := num_votes)) OVER w
              IS DISTINCT FROM struct_pack(a := valid_to, b := average_rating, c := num_votes) AS changed
    FROM spans WINDOW w AS (PARTITION BY title_id, dump_day ORDER BY k)
)
SELECT title_id, dump_day AS valid_from, valid_to, k AS known_from,
       lead(k) OVER (PARTITION BY title_id, dump_day ORDER BY k) AS known_to, average_rating, num_votes
FROM marked WHERE changed
