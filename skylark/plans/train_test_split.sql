-- Repeatable 70/30 split of distinct window ids by an md5 hash of '42:<window_id>'.
SELECT window_id,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(window_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.7
            THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT window_id FROM motion_features)
