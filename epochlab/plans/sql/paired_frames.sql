SELECT file, frame,
       min(label) FILTER (source = 'old') AS old_label,
       min(label) FILTER (source = 'new') AS new_label
FROM {{frame_labels}}
WHERE source IN ('old', 'new')
GROUP BY file, frame
HAVING count(*) = 2
