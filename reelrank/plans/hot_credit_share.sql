-- Per role: the 10 people with most credits and their share of the role's credits.
WITH c_lines AS (
    SELECT line, string_split(line, chr(9)) AS p FROM title_crew
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), c_win AS (
    SELECT p[1] AS id, max(line) AS line FROM c_lines WHERE len(p) = 3 AND p[1] <> '' GROUP BY p[1]
), crew AS (
    SELECT id AS title_id, CASE WHEN p[2] IN ('\N', '') THEN NULL ELSE list_filter(string_split(p[2], ','), lambda x: x <> '') END AS directors, CASE WHEN p[3] IN ('\N', '') THEN NULL ELSE list_filter(string_split(p[3], ','), lambda x: x <> '') END AS writers
    FROM (SELECT id, string_split(line, chr(9)) AS p FROM c_win)
),
edges AS (
    SELECT title_id, 'director' AS role, CAST(generate_subscripts(directors, 1) AS INTEGER) AS position,
           unnest(directors) AS person_id FROM crew WHERE directors IS NOT NULL
    UNION ALL
    SELECT title_id, 'writer', CAST(generate_subscripts(writers, 1) AS INTEGER), unnest(writers)
    FROM crew WHERE writers IS NOT NULL
)
, per AS (SELECT role, person_id, count(*) AS credits FROM edges GROUP BY role, person_id)
, tot AS (SELECT role, count(*) AS total FROM edges GROUP BY role)
SELECT role, CAST(rank AS INTEGER) AS rank, person_id, credits, credits / total AS share FROM (
    SELECT per.*, tot.total, row_number() OVER (PARTITION BY per.role ORDER BY credits DESC, person_id) AS rank
    FROM per JOIN tot USING (role)) WHERE rank <= 10
