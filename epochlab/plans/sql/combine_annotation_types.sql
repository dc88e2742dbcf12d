WITH used AS (
    SELECT *
    FROM {{annotated_frames}}
    WHERE clip_id IS NOT NULL AND label IS NOT NULL AND annotation_type <> 'other'
    QUALIFY rank() OVER (
        PARTITION BY clip_id, annotation_type ORDER BY exported_at DESC, in_path DESC
    ) = 1
)
SELECT clip_id, frame,
       min(label) FILTER (annotation_type = 'glance') AS glance_label,
       min(label) FILTER (annotation_type = 'steeringcontrol') AS steering_label,
       min(label) FILTER (annotation_type = 'secondarytasks') AS task_label
FROM used
GROUP BY clip_id, frame
