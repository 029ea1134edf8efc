-- Landing report per dump day.
WITH rows_ AS (
    SELECT dump_day, loaded_at, line, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS landed,
           split_part(line, chr(9), 1) AS title
    FROM ratings_daily
), per_day AS (
    SELECT dump_day, count(*) AS rows,
           count(*) FILTER (WHERE landed > dump_day + INTERVAL 1 DAY) AS late_rows,
           CAST(max(landed - dump_day) AS INTEGER) AS max_lag_days,
           count(*) - count(DISTINCT (loaded_at, line)) AS repeated_rows
    FROM rows_ GROUP BY dump_day
), corrected AS (
    SELECT dump_day, count(*) FILTER (WHERE n > 1) AS corrected_titles
    FROM (SELECT dump_day, title, count(DISTINCT line) AS n FROM rows_ GROUP BY dump_day, title)
    GROUP BY dump_day
)
SELECT p.dump_day, p.rows, p.late_rows, p.max_lag_days, p.repeated_rows,
       coalesce(c.corrected_titles, 0) AS corrected_titles
FROM per_day p LEFT JOIN corrected c USING (dump_day)
