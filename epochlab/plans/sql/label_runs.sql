SELECT source, file, label, min(frame) AS first_frame, max(frame) AS last_frame
FROM (
    SELECT *, frame - row_number() OVER (PARTITION BY source, file, label ORDER BY frame) AS run
    FROM {{frame_labels}}
)
GROUP BY source, file, label, run
