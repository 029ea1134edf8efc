-- Per credited person: distinct titles directed and written, with the name.
WITH c_lines AS (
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
SELECT e.person_id, p.name,
       count(DISTINCT e.title_id) FILTER (WHERE e.role = 'director') AS directed,
       count(DISTINCT e.title_id) FILTER (WHERE e.role = 'writer') AS written
FROM edges e LEFT JOIN people p USING (person_id) GROUP BY e.person_id, p.name
