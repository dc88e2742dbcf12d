-- The frames of all exports, with the clip and the type that each export annotates.
WITH ids AS (
    SELECT *,
           regexp_extract(regexp_replace(split_part(in_path, '/', -1), '\.[^.]*$', ''),
                          '([0-9]+)_[b_]?(-?[0-9]+)(_[A-Za-z]+)?$', ['trip', 'start']) AS own,
           regexp_extract(filename, '([0-9]+)_[b_]?(-?[0-9]+)(_[A-Za-z]+)?\.mp4$',
                          ['trip', 'start']) AS video
    FROM annotation_docs
),
spans AS (
    SELECT in_path, dataset, filename, exported_at,
           if(dataset = 'steering control', 'steeringcontrol', dataset) AS dataset_name,
           CASE WHEN length(own.trip) BETWEEN 1 AND 18 AND length(ltrim(own.start, '-')) <= 18
                THEN TRY_CAST(own.start AS BIGINT) ELSE 0 END AS start_frame,
           CASE WHEN length(video.trip) BETWEEN 1 AND 18 AND length(ltrim(video.start, '-')) <= 18
                THEN video.trip || '_' || video.start END AS clip_id,
           unnest(spans) AS span
    FROM ids
)
SELECT in_path, dataset, filename, exported_at, dataset_name, clip_id,
       coalesce(nullif(regexp_extract(dataset_name, 'glance|steeringcontrol|secondarytasks'), ''),
                'other') AS annotation_type,
       start_frame + unnest(range(span.span_start, span.span_end)) AS frame,
       span.label AS label
FROM spans
