-- Per client: planned and landed events, and events that none of its producers can have sent.
WITH producers AS (
  SELECT topic, client_id AS name, start_time, event_count, coalesce(max_value, 300) AS below
  FROM producer_configs
  WHERE client_id IS NOT NULL AND coalesce(max_value, 300) >= 1 AND coalesce(max_delay_ms, 3000) >= 1 AND event_count > 0),
landed AS (
  SELECT DISTINCT topic, partition, "offset", name, value, event_time FROM input_events
  WHERE name IS NOT NULL AND value IS NOT NULL AND event_time IS NOT NULL),
planned AS (SELECT topic, name, count(*) AS producers, sum(event_count) AS planned FROM producers GROUP BY topic, name),
found AS (
  SELECT topic, name, count(*) AS landed,
         count(*) FILTER (NOT EXISTS (
           SELECT 1 FROM producers p
           WHERE p.topic = l.topic AND p.name = l.name AND l.event_time >= p.start_time AND l.value >= 0 AND l.value < p.below)) AS untraced
  FROM landed l GROUP BY topic, name)
SELECT topic, name, coalesce(producers, 0) AS producers, CAST(coalesce(planned, 0) AS BIGINT) AS planned, coalesce(landed, 0) AS landed,
       CAST(greatest(coalesce(planned, 0) - coalesce(landed, 0), 0) AS BIGINT) AS missing, coalesce(untraced, 0) AS untraced
FROM planned FULL JOIN found USING (topic, name)
