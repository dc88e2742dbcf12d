WITH matches AS (
    SELECT in_path,
           regexp_extract(file, '([0-9]+)_[b_]?(-?[0-9]+)(_[A-Za-z]+)?$', ['trip', 'start']) AS id
    FROM file_listing
),
parts AS (
    SELECT *, length(id.trip) BETWEEN 1 AND 18 AND length(ltrim(id.start, '-')) <= 18 AS fits
    FROM matches
)
SELECT in_path,
       CASE WHEN fits THEN TRY_CAST(id.trip AS BIGINT) END AS trip_id,
       CASE WHEN fits THEN TRY_CAST(id.start AS BIGINT) END AS start_frame,
       CASE WHEN fits THEN id.trip || '_' || id.start END AS clip_id
FROM parts
