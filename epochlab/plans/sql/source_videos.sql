SELECT in_path, nullif(replace(regexp_extract(file, '[0-9]+_b?[0-9]+$'), 'b', ''), '') AS clip_id
FROM file_listing
WHERE starts_with(in_path, '/clips/') AND ends_with(in_path, 'mp4')
  AND (contains(lower(in_path), 'ct6') OR contains(lower(in_path), 'cadillac'))
  AND NOT contains(lower(in_path), 'cadillac_ttc_baselines')
