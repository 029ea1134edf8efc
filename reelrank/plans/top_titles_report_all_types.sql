-- The documented top-20 report of every title type, ranked and matched within each type.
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
c_lines AS (
    SELECT line, string_split(line, chr(9)) AS p FROM title_crew
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), c_win AS (
    SELECT p[1] AS id, max(line) AS line FROM c_lines WHERE len(p) = 3 AND p[1] <> '' GROUP BY p[1]
), crew AS (
    SELECT id AS title_id, CASE WHEN p[2] IN ('\N', '') THEN NULL ELSE list_filter(string_split(p[2], ','), lambda x: x <> '') END AS directors, CASE WHEN p[3] IN ('\N', '') THEN NULL ELSE list_filter(string_split(p[3], ','), lambda x: x <> '') END AS writers
    FROM (SELECT id, string_split(line, chr(9)) AS p FROM c_win)
),
n_lines AS (
    SELECT line, string_split(line, chr(9)) AS p FROM name_basics
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), n_win AS (
    SELECT p[1] AS id, max(line) AS line FROM n_lines WHERE len(p) = 6 AND p[1] <> '' GROUP BY p[1]
), people AS (
    SELECT id AS person_id, nullif(nullif(p[2], '\N'), '') AS name, nullif(nullif(p[3], '\N'), '') AS birth_year,
           nullif(nullif(p[4], '\N'), '') AS death_year, CASE WHEN p[5] IN ('\N', '') THEN NULL ELSE list_filter(string_split(p[5], ','), lambda x: x <> '') END AS professions, CASE WHEN p[6] IN ('\N', '') THEN NULL ELSE list_filter(string_split(p[6], ','), lambda x: x <> '') END AS known_for
    FROM (SELECT id, string_split(line, chr(9)) AS p FROM n_win)
),
edges AS (
    SELECT title_id, 'director' AS role, CAST(generate_subscripts(directors, 1) AS INTEGER) AS position,
           unnest(directors) AS person_id FROM crew WHERE directors IS NOT NULL
    UNION ALL
    SELECT title_id, 'writer', CAST(generate_subscripts(writers, 1) AS INTEGER), unnest(writers)
    FROM crew WHERE writers IS NOT NULL
),
eligible AS (
    SELECT t.title_id, t.title_type, t.primary_title, t.genres, r.average_rating, r.num_votes
    FROM titles t JOIN ratings r USING (title_id)
    WHERE t.title_type IS NOT NULL AND r.num_votes > 50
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
, top AS (
    SELECT * FROM (SELECT title_id, title_type, average_rating, num_votes,
                          row_number() OVER (PARTITION BY title_type ORDER BY score DESC, title_id) AS rank
                   FROM scored)
    WHERE rank <= 20
), top_full AS (
    SELECT top.rank, top.title_id, top.title_type, t.primary_title, t.original_title, t.is_adult,
           t.start_year, t.runtime_minutes, t.genres, top.average_rating, top.num_votes
    FROM top JOIN titles t USING (title_id)
), e AS (SELECT * FROM edges WHERE title_id IN (SELECT title_id FROM top))
, named AS (
    SELECT e.title_id, e.role,
           string_agg(p.name, ' , ' ORDER BY e.position) FILTER (WHERE p.name IS NOT NULL) AS names
    FROM e LEFT JOIN people p USING (person_id) GROUP BY e.title_id, e.role
), wanted AS (
    SELECT DISTINCT e.title_id, e.role, top.title_type, k.known_id
    FROM e JOIN top USING (title_id)
    JOIN (SELECT person_id, unnest(known_for) AS known_id FROM people
          WHERE known_for IS NOT NULL) k USING (person_id)
), kf AS (
    SELECT w.title_id, w.role, string_agg(t.primary_title, ' , ' ORDER BY w.known_id) AS known
    FROM wanted w JOIN titles t ON t.title_id = w.known_id AND t.title_type = w.title_type
    GROUP BY w.title_id, w.role
)
SELECT f.title_type, CAST(f.rank AS INTEGER) AS rank, f.primary_title, f.original_title,
       dn.names AS director_name, wn.names AS writer_name,
       CASE WHEN regexp_full_match(f.is_adult, '[+-]?[0-9]+') AND TRY_CAST(f.is_adult AS INTEGER) = 1
            THEN 'Yes' ELSE 'No' END AS is_adult,
       f.start_year, f.runtime_minutes,
       '[' || coalesce(array_to_string(f.genres, ','), '') || ']' AS genres,
       f.average_rating, f.num_votes,
       coalesce(wk.known, '') AS writer_known_for, coalesce(dk.known, '') AS director_known_for
FROM top_full f
LEFT JOIN named dn ON dn.title_id = f.title_id AND dn.role = 'director'
LEFT JOIN named wn ON wn.title_id = f.title_id AND wn.role = 'writer'
LEFT JOIN kf dk ON dk.title_id = f.title_id AND dk.role = 'director'
LEFT JOIN kf wk ON wk.title_id = f.title_id AND wk.role = 'writer'
