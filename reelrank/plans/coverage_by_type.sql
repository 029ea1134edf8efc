-- Per type: titles without rating, crew row, any credit or a resolvable credit.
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
)
, unresolved AS (SELECT DISTINCT title_id FROM edges WHERE person_id NOT IN (SELECT person_id FROM people))
SELECT t.title_type, count(*) AS titles,
       count(*) FILTER (WHERE r.title_id IS NULL) AS unrated,
       count(*) FILTER (WHERE c.title_id IS NULL) AS no_crew,
       count(*) FILTER (WHERE c.title_id IS NOT NULL AND c.directors IS NULL AND c.writers IS NULL) AS no_credit,
       count(*) FILTER (WHERE u.title_id IS NOT NULL) AS unresolved
FROM titles t LEFT JOIN ratings r USING (title_id) LEFT JOIN crew c USING (title_id)
     LEFT JOIN unresolved u USING (title_id)
GROUP BY t.title_type
