once AS (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM events))
SELECT p.user_id, p.event_id AS purchase_id, p.ts AS purchase_ts, e.event_id, e.ts AS event_ts, e.event_type
FROM once p LEFT JOIN once e ON e.user_id = p.user_id AND e.ts < p.ts AND e.ts >= p.ts - INTERVAL 30 MINUTE
WHERE p.event_type = 'purchase'
