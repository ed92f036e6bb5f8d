-- Landed events per first drop reason.
SELECT reason, count(*) AS events FROM (
  SELECT CASE WHEN name IS NULL THEN 'null_key'
              WHEN name = 'None' THEN 'none_key'
              WHEN value IS NULL OR event_time IS NULL THEN 'null_payload'
              WHEN epoch_us(event_time) < 0 THEN 'before_epoch'
              WHEN value % 3 <> 0 AND value % 5 <> 0 THEN 'unclassified'
              ELSE 'counted' END AS reason
  FROM input_events)
GROUP BY reason
