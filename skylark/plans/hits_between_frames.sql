-- Bullet / object pairs whose corners, moving straight from one frame to the next, come closer than a fifth of their sizes.
WITH o AS (SELECT DISTINCT session_id, frame, object_id, kind, width + height AS size, x + width AS cx, y + height AS cy FROM object_positions),
f AS (SELECT session_id, frame, lead(frame) OVER (PARTITION BY session_id ORDER BY frame) AS next_frame FROM (SELECT DISTINCT session_id, frame FROM o)),
m AS (
    SELECT a.*, f.next_frame, b.kind AS later_kind, b.size AS later_size, b.cx AS ex, b.cy AS ey
    FROM o a JOIN f USING (session_id, frame) JOIN o b ON b.session_id = a.session_id AND b.frame = f.next_frame AND b.object_id = a.object_id
),
p AS (
    SELECT s.session_id, s.frame, s.next_frame, s.object_id AS bullet_id, t.object_id, t.kind, (s.size + t.size) / 5.0 AS lim,
           s.cx - t.cx AS rx, s.cy - t.cy AS ry, s.ex - t.ex AS qx, s.ey - t.ey AS qy,
           s.later_kind = 'bullet' AND t.later_kind <> 'bullet' AS still, (s.later_size + t.later_size) / 5.0 AS later_lim
    FROM m s JOIN m t ON s.session_id = t.session_id AND s.frame = t.frame WHERE s.kind = 'bullet' AND t.kind <> 'bullet'
),
w AS (SELECT *, CASE WHEN qx = rx AND qy = ry THEN 0 ELSE greatest(0, least(1, -(rx * (qx - rx) + ry * (qy - ry)) / ((qx - rx) ** 2 + (qy - ry) ** 2))) END AS t FROM p),
d AS (SELECT *, sqrt((rx + (qx - rx) * t) ** 2 + (ry + (qy - ry) * t) ** 2) AS distance, sqrt(rx * rx + ry * ry) AS d0, sqrt(qx * qx + qy * qy) AS d1 FROM w)
SELECT session_id, frame, next_frame, bullet_id, object_id, kind, round(distance, 6) AS distance, d0 < lim OR (still AND d1 < later_lim) AS seen
FROM d WHERE distance < lim
