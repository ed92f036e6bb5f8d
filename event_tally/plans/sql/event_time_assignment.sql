-- Landed events with a usable event time, plus epoch milliseconds.
SELECT topic, "partition", "offset", name, value, epoch_ms(event_time) AS event_ms, event_time
FROM input_events
WHERE event_time IS NOT NULL AND epoch_us(event_time) >= 0
