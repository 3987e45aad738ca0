-- Walk rows kept when the md5 draw of their window id is below 0.4; other classes whole.
SELECT * FROM motion_features
WHERE activity IS DISTINCT FROM 'walk'
   OR ('0x' || substr(md5('42:' || CAST(window_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.4
