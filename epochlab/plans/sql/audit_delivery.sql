SELECT DISTINCT if(n < 12, 'under_quota', 'over_quota') AS finding, subject_id,
       CAST(NULL AS VARCHAR) AS in_path, n AS clips
FROM {{roster_coverage}}
WHERE n <> 12
UNION ALL
SELECT 'orphan', NULL, in_path, NULL
FROM file_listing
WHERE starts_with(in_path, '/delivery/')
  AND regexp_replace(file, '_\pL+$', '') NOT IN (SELECT file FROM {{roster_files}})
