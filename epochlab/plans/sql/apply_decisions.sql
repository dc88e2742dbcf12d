SELECT a.file, a.frame, bad_match,
       coalesce(d.mediated_label, a.old_label) AS mediated_label,
       coalesce(d.old_label = d.mediated_label, true) AS old_label_match,
       coalesce(d.new_label = d.mediated_label, true) AS new_label_match,
       bad_match IS TRUE AND d.mediated_label IS NULL AS unresolved
FROM {{align_frames}} a
LEFT JOIN (
    SELECT * FROM decisions QUALIFY saved_at = max(saved_at) OVER (PARTITION BY file, frame)
) d ON d.file = a.file AND d.frame = a.frame
