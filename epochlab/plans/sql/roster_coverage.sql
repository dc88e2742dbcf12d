SELECT in_path, file, trip_label_share, sample_id, subject_id,
       count(*) OVER (PARTITION BY subject_id) AS n
FROM {{roster_files}}
LEFT JOIN trips USING (trip_label_share)
