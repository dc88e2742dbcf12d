WITH homes(source, folder) AS (
    VALUES ('coded', '/coded/glance_10hz/'), ('can', '/review/can/'),
           ('old', '/review/annotation/archive/previous/'),
           ('new', '/review/annotation/archive/new/'), ('mediation', '/review/annotation/')
),
listed AS (
    SELECT source, file, size_bytes
    FROM file_listing
    JOIN homes ON folder = regexp_replace(in_path, '[^/]*$', '')
    WHERE ends_with(in_path, '.csv')
),
loaded AS (
    SELECT source, file, count(*) AS n FROM {{label_rows}} GROUP BY source, file
    UNION ALL
    SELECT 'can', file, count(*) FROM telemetry_clips GROUP BY file
)
SELECT source, file, if(n IS NULL, 'not_loaded', 'not_listed') AS finding, size_bytes,
       coalesce(n, 0) AS n_rows
FROM listed
FULL JOIN loaded USING (source, file)
WHERE size_bytes IS NULL OR n IS NULL
