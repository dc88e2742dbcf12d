WITH counted AS (
    SELECT *,
           count(dataset) OVER (PARTITION BY clip_id, annotation_type, dataset) AS d,
           count(filename) OVER (PARTITION BY clip_id, annotation_type, filename) AS f,
           count(uncodable) OVER (PARTITION BY clip_id, annotation_type, uncodable) AS u,
           count(framecount) OVER (PARTITION BY clip_id, annotation_type, framecount) AS c
    FROM {{summarize_annotation_epochs}}
),
settled AS (
    SELECT clip_id, annotation_type AS kind,
           first(dataset ORDER BY d DESC, dataset) AS dataset,
           first(filename ORDER BY f DESC, filename) AS filename,
           first(uncodable ORDER BY u DESC, uncodable) AS uncodable,
           first(framecount ORDER BY c DESC, framecount) AS framecount
    FROM counted
    GROUP BY clip_id, annotation_type
)
SELECT clip_id,
       min(dataset) FILTER (kind = 'glance') AS dataset_glance,
       min(dataset) FILTER (kind = 'steeringcontrol') AS dataset_steeringcontrol,
       min(dataset) FILTER (kind = 'secondarytasks') AS dataset_secondarytasks,
       min(dataset) FILTER (kind = 'other') AS dataset_other,
       min(filename) FILTER (kind = 'glance') AS filename_glance,
       min(filename) FILTER (kind = 'steeringcontrol') AS filename_steeringcontrol,
       min(filename) FILTER (kind = 'secondarytasks') AS filename_secondarytasks,
       min(filename) FILTER (kind = 'other') AS filename_other,
       min(uncodable) FILTER (kind = 'glance') AS uncodable_glance,
       min(uncodable) FILTER (kind = 'steeringcontrol') AS uncodable_steeringcontrol,
       min(uncodable) FILTER (kind = 'secondarytasks') AS uncodable_secondarytasks,
       min(uncodable) FILTER (kind = 'other') AS uncodable_other,
       min(framecount) FILTER (kind = 'glance') AS framecount_glance,
       min(framecount) FILTER (kind = 'steeringcontrol') AS framecount_steeringcontrol,
       min(framecount) FILTER (kind = 'secondarytasks') AS framecount_secondarytasks,
       min(framecount) FILTER (kind = 'other') AS framecount_other
FROM settled
GROUP BY clip_id
