WITH coded AS (SELECT * FROM {{frame_labels}} WHERE source = 'coded'),
fine AS (
    SELECT file, frame, min(label) AS label
    FROM {{extract_new_labels}}
    WHERE frame IS NOT NULL AND label IS NOT NULL
    GROUP BY file, frame
),
votes AS (
    SELECT c.file, c.frame, f.label, count(*) AS n, min(f.frame) AS earliest
    FROM (SELECT *, frame + unnest(range(3)) AS stands_for FROM coded) c
    JOIN fine f ON f.file = c.file AND f.frame = stands_for
    GROUP BY ALL
),
usual AS (
    SELECT file, frame, first(label ORDER BY n DESC, earliest) AS label FROM votes GROUP BY ALL
)
SELECT file,
       count(*) AS coded_frames,
       count(usual.label) AS compared,
       count(*) FILTER (usual.label = coded.label) AS agreeing,
       agreeing / nullif(compared, 0) AS agreement
FROM coded
LEFT JOIN usual USING (file, frame)
WHERE file IN (SELECT file FROM fine)
GROUP BY file
