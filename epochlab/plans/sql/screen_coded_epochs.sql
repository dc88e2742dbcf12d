SELECT c.in_path, c.file, c.clip_id, c.trip_id, t.trip_label_share, t.subject_id,
       coalesce(v.videos, 0) AS n_videos,
       r.file IS NOT NULL AS rejected,
       n_videos = 2 AND NOT rejected AS eligible
FROM {{coded_files}} c
LEFT JOIN trips t ON t.trip_id = c.trip_id
LEFT JOIN (
    SELECT clip_id, count(*) AS videos FROM {{source_videos}} GROUP BY clip_id
) v ON v.clip_id = c.clip_id
LEFT JOIN (
    SELECT DISTINCT file FROM coded_labels
    WHERE label IN ('Eyes Closed', 'No Eyes Visible', 'not_annotatable', 'not_annotated')
) r ON r.file = c.file
