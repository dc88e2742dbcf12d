-- One label per source, epoch and frame.
SELECT source, regexp_replace(file, '_glance', '') AS file, frame, min(label) AS label
FROM {{label_rows}}
WHERE frame IS NOT NULL AND label IS NOT NULL
GROUP BY 1, 2, 3
