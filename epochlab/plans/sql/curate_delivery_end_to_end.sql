WITH clips AS {{cut_telemetry_clips}},
aligned AS (
    SELECT file, frame, ts_micro, automation_level, old_label, new_label
    FROM clips
    FULL JOIN (
        SELECT file, frame, min(label) AS old_label FROM {{extract_previous_labels}} GROUP BY ALL
    ) USING (file, frame)
    FULL JOIN (
        SELECT file, frame, min(label) AS new_label FROM {{extract_new_labels}} GROUP BY ALL
    ) USING (file, frame)
)
SELECT a.*, a.old_label <> a.new_label AS disputed, coalesce(mediated_label, a.old_label) AS label
FROM aligned a
LEFT JOIN {{upsert_decisions}} USING (file, frame)
WHERE a.frame IS NOT NULL AND a.file IN (SELECT file FROM clips)
