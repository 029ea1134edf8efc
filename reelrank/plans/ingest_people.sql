-- Literal people: comma cut, '' pads, professions and known-for wrapped whole.
WITH data AS (
    SELECT string_split(rtrim(split_part(line, ',', 1), chr(9)), chr(9)) AS p FROM name_basics
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
)
SELECT p[1] AS person_id, coalesce(p[2], '') AS name, coalesce(p[3], '') AS birth_year,
       coalesce(p[4], '') AS death_year, [coalesce(p[5], '')] AS professions,
       [coalesce(p[6], '')] AS known_for
FROM data WHERE len(p) <= 6
