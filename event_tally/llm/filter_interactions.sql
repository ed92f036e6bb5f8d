-- What each step of each order of five document filters removes, per language.
WITH texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
failed AS (
  SELECT t.doc_id, part,
         [len(words) < 100,
          100 * len(list_distinct(words)) < 80 * len(words),
          100 * length(regexp_replace(text, '[^A-Z]+', '', 'g')) > 10 * length(text),
          regexp_matches(text, '[#$%&*|]'),
          t.doc_id > min(t.doc_id) OVER (PARTITION BY text)] AS fails,
         coalesce(l.good, false) AS good, coalesce(l.toxic, false) AS toxic
  FROM texts t
  LEFT JOIN (SELECT doc_id, max(quality) = 1 AS good, max(toxic) = 1 AS toxic FROM labels GROUP BY doc_id) l ON l.doc_id = t.doc_id),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l, unnest(range(1, 6)) AS i),
orders AS (
  SELECT [a.i, b.i, c.i, d.i, e.i] AS o, a.l || b.l || c.l || d.l || e.l AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.i, b.i, c.i, d.i, e.i])) = 5),
steps AS (
  SELECT part, filter_order, step, o[step] AS f, fails[o[step]] AS now, good, toxic,
         len(list_filter(o[1:step - 1], lambda x: fails[x])) > 0 AS gone,
         len(list_filter(fails, lambda x: x)) AS n_fails
  FROM failed, orders, range(1, 6) AS s(step)),
counted AS (
  SELECT part, filter_order, step, f,
         count(*) FILTER (NOT now AND NOT gone) AS kept,
         count(*) FILTER (now AND NOT gone) AS removed,
         count(*) FILTER (now AND gone) AS redundant,
         count(*) FILTER (now AND n_fails = 1) AS unique_fails,
         count(*) FILTER (now AND NOT gone AND good) AS good_lost,
         count(*) FILTER (now AND NOT gone AND toxic) AS toxic_lost
  FROM steps GROUP BY part, filter_order, step, f)
SELECT part, filter_order, CAST(step AS INTEGER) AS step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, f) AS BIGINT) AS shapley
FROM counted
