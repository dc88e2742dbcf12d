SELECT e.file,
       CASE WHEN size_bytes > 0 THEN 'skipped'
            WHEN n IS NULL THEN 'no_telemetry'
            WHEN size_bytes IS NOT NULL THEN 'rewritten'
            ELSE 'written' END AS action,
       if(size_bytes > 0, 0, coalesce(n, 0)) AS rows_written
FROM {{roster_epochs}} e
LEFT JOIN file_listing ON in_path = '/delivery/can/30hz/' || e.file || '.csv'
LEFT JOIN (SELECT file, count(*) AS n FROM {{cut_telemetry_clips}} GROUP BY file) c
       ON c.file = e.file
