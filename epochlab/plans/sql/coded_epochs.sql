SELECT DISTINCT
       regexp_replace(file, '_[0-9]+_glance$', '') AS trip_label_share,
       TRY_CAST(regexp_extract(file, '([0-9]+)_glance$', 1) AS BIGINT) AS start_frame
FROM {{coded_files}}
WHERE regexp_matches(file, '_[0-9]{1,18}_glance$')
