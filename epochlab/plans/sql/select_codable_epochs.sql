WITH clips AS (
    SELECT *,
           CAST(split_part(clip_id, '_', 1) AS BIGINT) AS trip_id,
           CAST(split_part(clip_id, '_', 2) AS BIGINT) AS start_frame
    FROM {{pivot_annotation_types}}
    WHERE clip_id IS NOT NULL
)
SELECT clip_id, trip_id, start_frame, trip_label_share,
       (uncodable_glance OR uncodable_steeringcontrol OR uncodable_secondarytasks) IS FALSE
           AS codable,
       (framecount_glance = framecount_steeringcontrol) IS TRUE AS equal_counts,
       codable AND equal_counts AS selected
FROM clips
LEFT JOIN trips USING (trip_id)
