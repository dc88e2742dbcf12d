WITH coded AS (SELECT * FROM {{frame_labels}} WHERE source = 'coded')
SELECT subject_id, a.label AS from_label, b.label AS to_label, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY subject_id, a.label) AS probability
FROM coded a
JOIN coded b ON b.file = a.file AND b.frame = a.frame + 3 AND b.label <> a.label
LEFT JOIN trips ON trip_label_share = regexp_replace(a.file, '_[0-9]+$', '')
GROUP BY subject_id, a.label, b.label
