-- Landed events that carry a client.
SELECT * FROM input_events WHERE name IS NOT NULL AND name <> 'None'
