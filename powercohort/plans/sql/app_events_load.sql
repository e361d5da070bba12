-- One row per event id; redelivered copies are identical.
SELECT DISTINCT event_id, device_id, user_id, ts, date, event_name, platform
  FROM app_events WHERE event_id IS NOT NULL AND device_id IS NOT NULL AND ts IS NOT NULL
