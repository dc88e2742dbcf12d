SELECT file, frame,
       CASE WHEN s.saved_at IS NULL THEN 'added'
            WHEN d.old_label IS NULL THEN 'retired'
            WHEN s.old_label = d.old_label AND s.new_label = d.new_label THEN 'kept'
            ELSE 'reopened' END AS action,
       if(action = 'retired', s.old_label, d.old_label) AS old_label,
       if(action = 'retired', s.new_label, d.new_label) AS new_label,
       if(action IN ('kept', 'retired'), s.mediated_label, NULL) AS mediated_label
FROM (SELECT * FROM {{paired_frames}} WHERE old_label <> new_label) d
FULL JOIN {{upsert_decisions}} s USING (file, frame)
