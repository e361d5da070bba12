-- Event names loaded on or after two days before 2024-04-03.
SELECT DISTINCT event_name FROM app_events WHERE date >= DATE '2024-04-01' AND event_name IS NOT NULL ORDER BY event_name
