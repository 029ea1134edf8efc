-- What five text filters remove, for each source, order of the filters and step.
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
  FROM documents
), firsts AS (
  SELECT text, min(doc_id) AS least FROM texts GROUP BY text
), judged AS (
  SELECT part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
         CASE WHEN len(words) < 50 THEN 'A' ELSE '' END
         || CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' ELSE '' END
         || CASE WHEN 100 * length(regexp_replace(t.text, '[^A-Z]', '', 'g')) > 5 * length(t.text) THEN 'C' ELSE '' END
         || CASE WHEN regexp_matches(t.text, '[#$%&*|]') THEN 'D' ELSE '' END
         || CASE WHEN t.doc_id > f.least THEN 'E' ELSE '' END AS failing
  FROM texts t JOIN firsts f ON t.text = f.text LEFT JOIN labels l ON t.doc_id = l.doc_id
), sets AS (
  SELECT part, failing, count(*) AS n, count_if(good) AS good, count_if(toxic) AS toxic FROM judged GROUP BY ALL
), letters(f) AS (
  VALUES ('A'), ('B'), ('C'), ('D'), ('E')
), orders AS (
  SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), steps AS (
  SELECT filter_order, step, filter_order[step] AS f, left(filter_order, step - 1) AS earlier
  FROM orders, range(1, 6) r(step)
), removed AS (
  SELECT part, filter_order, step, f,
         sum(CASE WHEN translate(failing, earlier || f, '') = failing THEN n ELSE 0 END) AS kept,
         sum(CASE WHEN translate(failing, earlier, '') = failing AND contains(failing, f) THEN n ELSE 0 END) AS removed,
         sum(CASE WHEN translate(failing, earlier, '') <> failing AND contains(failing, f) THEN n ELSE 0 END) AS redundant,
         sum(CASE WHEN failing = f THEN n ELSE 0 END) AS unique_fails,
         sum(CASE WHEN translate(failing, earlier, '') = failing AND contains(failing, f) THEN good ELSE 0 END) AS good_lost,
         sum(CASE WHEN translate(failing, earlier, '') = failing AND contains(failing, f) THEN toxic ELSE 0 END) AS toxic_lost
  FROM sets, steps GROUP BY part, filter_order, step, f
)
SELECT part, filter_order, step::INT AS step, kept::BIGINT AS kept, removed::BIGINT AS removed, redundant::BIGINT AS redundant,
       unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost, toxic_lost::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, f))::BIGINT AS shapley
FROM removed
