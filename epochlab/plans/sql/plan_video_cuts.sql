SELECT file,
       '/raw/vids/' || trip_label_share || '.mp4' AS vid_path,
       '/delivery/videos/4-panel/' || file || '.mp4' AS out_path,
       start_frame,
       (CAST(start_frame - 1 AS HUGEINT) * 1000 // 30) / 1000 AS start_time,
       20 AS duration_s
FROM {{roster_epochs}}
WHERE file NOT IN (
    SELECT file FROM file_listing WHERE regexp_full_match(in_path, '/delivery/videos/4-panel/[^/]*')
)
