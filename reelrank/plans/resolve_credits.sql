-- Movies with a crew row: credited names per role in credit order, and unknown credits.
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
, movie_crew AS (SELECT c.title_id FROM crew c JOIN titles t USING (title_id) WHERE t.title_type = 'movie')
, named AS (SELECT e.*, p.name FROM edges e LEFT JOIN people p USING (person_id)
            WHERE e.title_id IN (SELECT title_id FROM movie_crew))
, agg AS (
    SELECT title_id,
           string_agg(name, ' , ' ORDER BY position) FILTER (WHERE role = 'director' AND name IS NOT NULL) AS director_names,
           string_agg(name, ' , ' ORDER BY position) FILTER (WHERE role = 'writer' AND name IS NOT NULL) AS writer_names,
           CAST(count(*) FILTER (WHERE name IS NULL) AS INTEGER) AS unresolved
    FROM named GROUP BY title_id)
SELECT m.title_id, a.director_names, a.writer_names, CAST(coalesce(a.unresolved, 0) AS INTEGER) AS unresolved
FROM movie_crew m LEFT JOIN agg a USING (title_id)
