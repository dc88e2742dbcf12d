SELECT in_path, file,
       regexp_replace(file, '_[0-9]+$', '') AS trip_label_share,
       nullif(regexp_extract(file, '[0-9]+_[0-9]+$'), '') AS sample_id
FROM file_listing
WHERE regexp_full_match(in_path, '/delivery/videos/2-panel/[^/]*')
