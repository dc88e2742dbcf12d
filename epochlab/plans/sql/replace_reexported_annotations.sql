WITH winners AS (
    SELECT dataset, filename,
           first(in_path ORDER BY exported_at DESC, in_path DESC) AS in_path,
           count(*) AS versions
    FROM annotation_docs
    WHERE dataset IS NOT NULL AND filename IS NOT NULL
    GROUP BY dataset, filename
)
SELECT winners.*, coalesce(n, 0) AS frames
FROM winners
LEFT JOIN (SELECT in_path, count(*) AS n FROM {{annotated_frames}} GROUP BY in_path) USING (in_path)
