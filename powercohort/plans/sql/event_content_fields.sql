-- Completion fraction, programme and start-video ids per event.
SELECT DISTINCT event_id,
       CASE WHEN position IS NULL OR duration IS NULL OR duration = 0 THEN NULL
            ELSE sign(position) * sign(duration)
                 * CAST(((2 * CAST(abs(position) AS HUGEINT) + 10 * CAST(abs(duration) AS HUGEINT))
                              // (20 * CAST(abs(duration) AS HUGEINT))) AS DOUBLE) / 100.0 END AS content_completion_pct,
       CASE WHEN content_type = 'EPISODE' THEN content_series_id ELSE content_id END AS program_id,
       coalesce(content_series_id, content_id) AS start_video_content_id
  FROM app_events WHERE ts >= TIMESTAMP '2024-03-04 00:00:00' AND ts < TIMESTAMP '2024-04-01 00:00:00'
