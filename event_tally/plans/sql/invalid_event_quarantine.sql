-- Events the counter cannot process, with the reason.
SELECT * FROM (
  SELECT *, CASE WHEN value IS NULL OR event_time IS NULL THEN 'null_payload'
                 WHEN epoch_us(event_time) < 0 THEN 'before_epoch' END AS reason
  FROM input_events)
WHERE reason IS NOT NULL
