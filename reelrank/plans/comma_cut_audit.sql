-- Lines with a comma and fields lost by cutting each line at its first comma.
WITH all_lines AS (
    SELECT 'title_basics' AS table_name, line FROM title_basics
    UNION ALL SELECT 'title_ratings', line FROM title_ratings
    UNION ALL SELECT 'title_crew', line FROM title_crew
    UNION ALL SELECT 'name_basics', line FROM name_basics
), data AS (
    SELECT table_name, line, rtrim(line, chr(9)) AS whole,
           rtrim(split_part(line, ',', 1), chr(9)) AS cut
    FROM all_lines
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
)
SELECT table_name, count(*) AS lines, count(*) FILTER (WHERE contains(line, ',')) AS cut_lines,
       CAST(sum(CASE WHEN whole = '' THEN 0 ELSE len(string_split(whole, chr(9))) END
              - CASE WHEN cut = '' THEN 0 ELSE len(string_split(cut, chr(9))) END) AS BIGINT)
           AS fields_lost
FROM data GROUP BY table_name
