WITH sampled AS (
    SELECT *, regexp_replace(file, 'glance', 'can') || '.csv' AS can_name
    FROM {{coded_files}}
    WHERE clip_id IN (SELECT sample_id FROM {{roster_files}})
),
copies AS (
    SELECT 'video' AS kind, clip_id, in_path,
           '/delivery/videos/' || if(contains(in_path, 'reclip'), '2', '4') || '-panel/'
               || trip_label_share || '_' || split_part(clip_id, '_', 2) || '.mp4' AS out_path
    FROM {{source_videos}}
    LEFT JOIN trips ON trip_id = TRY_CAST(split_part(clip_id, '_', 1) AS BIGINT)
    WHERE clip_id IN (SELECT clip_id FROM sampled)
    UNION
    SELECT 'labels', clip_id, in_path, '/delivery/annotation/previous_10hz/' || file || '.csv'
    FROM sampled
    UNION
    SELECT 'can', clip_id, '/coded/can_10hz/' || can_name, '/delivery/can_10hz/' || can_name
    FROM sampled
)
SELECT c.*, s.in_path IS NOT NULL AS source_listed, t.in_path IS NOT NULL AS target_listed
FROM copies c
LEFT JOIN file_listing s ON s.in_path = c.in_path
LEFT JOIN file_listing t ON t.in_path = c.out_path
