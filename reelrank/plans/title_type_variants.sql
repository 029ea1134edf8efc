-- Raw title-type spellings of valid titles with their canonical type and title counts.
WITH t_lines AS (
    SELECT line, string_split(line, chr(9)) AS p FROM title_basics
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), titles AS (
    SELECT p[1] AS title_id, nullif(nullif(string_split(max(line), chr(9))[2], '\N'), '') AS title_type
    FROM t_lines WHERE len(p) = 9 AND p[1] <> '' GROUP BY p[1]
), r_lines AS (
    SELECT line, string_split(line, chr(9)) AS p FROM title_ratings
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), ratings AS (
    SELECT p[1] AS title_id, CAST(string_split(max(line), chr(9))[3] AS INTEGER) AS num_votes
    FROM r_lines
    WHERE len(p) = 3 AND p[1] <> ''
      AND regexp_full_match(p[2], '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)')
      AND regexp_full_match(p[3], '[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
    GROUP BY p[1]
), canon(canonical_type) AS (
    VALUES ('tvEpisode'), ('movie'), ('short'), ('tvSeries'), ('video'), ('tvMovie'),
           ('tvMiniSeries'), ('tvSpecial'), ('videoGame'), ('tvShort')
), per_type AS (
    SELECT t.title_type, count(*) AS titles, count(*) FILTER (WHERE r.num_votes > 50) AS eligible_titles
    FROM titles t LEFT JOIN ratings r USING (title_id) GROUP BY t.title_type
)
SELECT p.title_type, c.canonical_type, coalesce(p.title_type = c.canonical_type, false) AS is_canonical,
       p.titles, p.eligible_titles
FROM per_type p LEFT JOIN canon c ON lower(trim(p.title_type)) = lower(c.canonical_type)
