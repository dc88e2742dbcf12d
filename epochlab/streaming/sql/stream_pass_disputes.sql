SELECT DISTINCT regexp_replace(o.file, '_glance', '') AS file, o.frame,
       o.label AS old_label, n.label AS new_label
FROM labels_old o
JOIN labels_new n
  ON regexp_replace(o.file, '_glance', '') = regexp_replace(n.file, '_glance', '')
 AND o.frame = n.frame AND o.label <> n.label
