-- Person and known-for position, resolved by exact title id.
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
n_lines AS (
    SELECT line, string_split(line, chr(9)) AS p FROM name_basics
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), n_win AS (
    SELECT p[1] AS id, max(line) AS line FROM n_lines WHERE len(p) = 6 AND p[1] <> '' GROUP BY p[1]
), people AS (
    SELECT id AS person_id, nullif(nullif(p[2], '\N'), '') AS name, nullif(nullif(p[3], '\N'), '') AS birth_year,
           nullif(nullif(p[4], '\N'), '') AS death_year, CASE WHEN p[5] IN ('\N', '') THEN NULL ELSE list_filter(string_split(p[5], ','), lambda x: x <> '') END AS professions, CASE WHEN p[6] IN ('\N', '') THEN NULL ELSE list_filter(string_split(p[6], ','), lambda x: x <> '') END AS known_for
    FROM (SELECT id, string_split(line, chr(9)) AS p FROM n_win)
)
, e AS (SELECT person_id, CAST(generate_subscripts(known_for, 1) AS INTEGER) AS position,
               unnest(known_for) AS title_id FROM people WHERE known_for IS NOT NULL)
SELECT e.person_id, e.position, e.title_id, t.primary_title, t.title_type
FROM e LEFT JOIN titles t USING (title_id)
