WITH epochs AS (
    SELECT DISTINCT file, TRY_CAST(regexp_extract(file, '[0-9]+$') AS BIGINT) AS start_frame,
           unnest(['telemetry', 'old', 'new', 'mediation']) AS source
    FROM telemetry_clips
    WHERE length(regexp_extract(file, '[0-9]+$')) BETWEEN 1 AND 18
),
lacking AS (
    SELECT file, source, start_frame + unnest(range(600)) AS frame FROM epochs
    EXCEPT SELECT file, 'telemetry', frame FROM {{clip_frames}} WHERE NOT isnan(ts_micro)
    EXCEPT SELECT file, source, frame FROM {{frame_labels}}
)
SELECT file, source, min(frame) AS first_frame, max(frame) AS last_frame, count(*) AS frames
FROM (
    SELECT *, frame - row_number() OVER (PARTITION BY file, source ORDER BY frame) AS run
    FROM lacking
)
GROUP BY file, source, run
