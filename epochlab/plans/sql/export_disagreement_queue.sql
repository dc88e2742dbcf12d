WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY file
        ORDER BY source_rank, frame NULLS LAST, old_label NULLS LAST, new_label NULLS LAST
    ) AS media_frame, media_frame * 1000 // 30 AS ms
    FROM {{align_frames}}
)
SELECT file, frame, media_frame,
       printf('%02d:%02d:%02d.%03d', ms // 3600000, ms // 60000 % 60, ms // 1000 % 60, ms % 1000)
           AS media_time,
       old_label, new_label
FROM numbered
WHERE bad_match
