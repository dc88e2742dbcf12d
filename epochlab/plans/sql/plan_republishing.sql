WITH labelled AS {{frame_labels}}
SELECT file,
       count(*) AS outdated_frames,
       count(mediated_label) AS by_verdict,
       count(*) FILTER (p.label IS NULL) AS unpublished
FROM (SELECT * FROM labelled WHERE source = 'old') o
FULL JOIN {{upsert_decisions}} USING (file, frame)
LEFT JOIN (SELECT * FROM labelled WHERE source = 'mediation') p USING (file, frame)
WHERE coalesce(mediated_label, o.label) IS NOT NULL
  AND coalesce(mediated_label, o.label) IS DISTINCT FROM p.label
GROUP BY file
