-- Clean people: professions and known-for titles split, names kept as read.
WITH data AS (
    SELECT line, string_split(line, chr(9)) AS p FROM name_basics
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), win AS (
    SELECT p[1] AS id, max(line) AS line FROM data WHERE len(p) = 6 AND p[1] <> '' GROUP BY p[1]
), f AS (SELECT id, string_split(line, chr(9)) AS p FROM win)
SELECT id AS person_id,
       nullif(nullif(p[2], '\N'), '') AS name,
       nullif(nullif(p[3], '\N'), '') AS birth_year,
       nullif(nullif(p[4], '\N'), '') AS death_year,
       CASE WHEN p[5] IN ('\N', '') THEN NULL
            ELSE list_filter(string_split(p[5], ','), lambda x: x <> '') END AS professions,
       CASE WHEN p[6] IN ('\N', '') THEN NULL
            ELSE list_filter(string_split(p[6], ','), lambda x: x <> '') END AS known_for
FROM f
