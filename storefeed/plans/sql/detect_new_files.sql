-- One row per uploaded name of the watched bucket: its earliest-delivered
-- finalize notification (ties by event id text) and the number naming it.
WITH counting AS (
    SELECT * FROM file_events
    WHERE event_type = 'OBJECT_FINALIZE' AND bucket = 'listing-uploads'
), ranked AS (
    SELECT name, generation, event_time, delivered_at,
           row_number() OVER (PARTITION BY name ORDER BY delivered_at, event_id) AS rn,
           count(*) OVER (PARTITION BY name) AS notifications
    FROM counting
)
SELECT name, generation, event_time, delivered_at, notifications
FROM ranked
WHERE rn = 1
