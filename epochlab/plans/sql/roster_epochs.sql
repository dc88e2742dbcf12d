SELECT DISTINCT file, trip_label_share,
       TRY_CAST(regexp_extract(file, '[0-9]+$') AS BIGINT) AS start_frame
FROM {{roster_files}}
WHERE regexp_matches(file, '_[0-9]{1,18}$')
