-- Runs of offsets that a partition lacks between its smallest and its largest, with the times around them.
WITH kept AS (
  SELECT topic, partition, "offset" AS o, min(broker_time) AS t
  FROM topic_records GROUP BY topic, partition, "offset"),
following AS (
  SELECT topic, partition, o, t, lead(o) OVER w AS next_o, lead(t) OVER w AS next_t
  FROM kept WINDOW w AS (PARTITION BY topic, partition ORDER BY o))
SELECT topic, partition, o + 1 AS first_offset, next_o - 1 AS last_offset, next_o - o - 1 AS records,
       t AS time_before, next_t AS time_after
FROM following WHERE next_o > o + 1
