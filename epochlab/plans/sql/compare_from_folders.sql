WITH annotation_docs AS (
    SELECT in_path, dataset, filename, received_at AS exported_at,
           from_json(if(status = 'ok', raw_text, 'null') -> 'spans',
                     '[{"label": "VARCHAR", "span_start": "BIGINT", "span_end": "BIGINT"}]') AS spans
    FROM {{ingest_annotation_json}}
    JOIN inbox_files USING (in_path)
),
clips AS (
    SELECT file, frame, ts_micro, automation_level
    FROM {{ingest_clip_csv}}
    WHERE frame IS NOT NULL AND in_path IN (
        SELECT first(in_path ORDER BY received_at DESC, in_path DESC)
        FROM inbox_files
        WHERE in_path LIKE '/inbox/clips/%.csv'
        GROUP BY split_part(in_path, '/', -1)
    )
)
SELECT file, frame, ts_micro, automation_level, old_label, new_label,
       ts_micro IS NULL OR isnan(ts_micro) OR old_label IS NULL OR new_label IS NULL AS bad_frame,
       old_label <> new_label AS bad_match
FROM clips
FULL JOIN (
    SELECT file, frame, min(label) AS old_label FROM {{ingest_label_csv}} GROUP BY ALL
) USING (file, frame)
FULL JOIN (
    SELECT file, frame, min(label) AS new_label FROM {{chosen_glance_frames}} GROUP BY ALL
) USING (file, frame)
WHERE frame IS NOT NULL AND file IN (SELECT file FROM clips)
