WITH base AS (
    SELECT regexp_replace(file, '_glance', '') AS file, frame, min(label) AS base_label
    FROM labels_old
    WHERE frame IS NOT NULL
    GROUP BY 1, 2
)
SELECT file, frame, coalesce(mediated_label, base_label) AS label,
       mediated_label IS NOT NULL AS decided
FROM base
LEFT JOIN {{upsert_decisions}} USING (file, frame)
