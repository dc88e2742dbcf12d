SELECT file, frame, old_label, new_label, mediated_label, saved_at
FROM decisions
WHERE file IS NOT NULL AND frame IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY file, frame
    ORDER BY saved_at DESC, mediated_label NULLS LAST, old_label NULLS LAST, new_label NULLS LAST
) = 1
