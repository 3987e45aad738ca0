-- Bullet / object pairs of one frame whose corners are closer than (w_a + w_b + h_a + h_b) / 5.
WITH o AS (SELECT DISTINCT * FROM object_positions),
p AS (
    SELECT b.session_id, b.frame, b.object_id AS bullet_id, t.object_id, t.kind,
           sqrt(((b.x + b.width) - (t.x + t.width)) * ((b.x + b.width) - (t.x + t.width)) +
                ((b.y + b.height) - (t.y + t.height)) * ((b.y + b.height) - (t.y + t.height))) AS distance,
           (b.width + t.width + b.height + t.height) / 5.0 AS lim
    FROM o b JOIN o t ON b.session_id = t.session_id AND b.frame = t.frame
    WHERE b.kind = 'bullet' AND t.kind <> 'bullet'
)
SELECT session_id, frame, bullet_id, object_id, kind, distance FROM p WHERE distance < lim
