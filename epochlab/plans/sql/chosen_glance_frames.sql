SELECT clip_id, trip_label_share || '_' || split_part(clip_id, '_', 2) AS file, frame, label
FROM {{pivot_annotation_types}}
LEFT JOIN trips ON trip_id = TRY_CAST(split_part(clip_id, '_', 1) AS BIGINT)
LEFT JOIN {{flatten_annotation_exports}} ON dataset = dataset_glance AND filename = filename_glance
WHERE clip_id IS NOT NULL
