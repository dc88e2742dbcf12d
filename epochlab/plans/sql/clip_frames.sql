SELECT *, line_no - 1 + TRY_CAST(regexp_extract(file, '[0-9]+$') AS BIGINT) AS frame
FROM telemetry_clips
