SELECT in_path, file,
       nullif(regexp_extract(file, '([0-9]+_[0-9]+)_glance', 1), '') AS clip_id,
       TRY_CAST(split_part(clip_id, '_', 1) AS BIGINT) AS trip_id
FROM file_listing
WHERE regexp_full_match(in_path, '/coded/glance_10hz/[^/]*\.csv')
