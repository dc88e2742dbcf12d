SELECT dataset_name AS dataset, clip_id, annotation_type,
       bool_and(coalesce(label IN ('No Eyes Visible', 'not_codable'), false)) AS uncodable,
       count(*) AS framecount,
       min(filename) AS filename
FROM {{annotated_frames}}
GROUP BY dataset_name, clip_id, annotation_type
