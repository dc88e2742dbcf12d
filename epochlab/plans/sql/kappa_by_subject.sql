WITH scoped AS (
    SELECT 'subject' AS scope, subject_id, old_label, new_label
    FROM {{paired_frames}}
    LEFT JOIN trips ON trip_label_share = regexp_replace(file, '_[0-9]+$', '')
    UNION ALL
    SELECT 'overall', NULL, old_label, new_label FROM {{paired_frames}}
),
given AS (SELECT scope, subject_id, new_label AS label, count(*) AS times FROM scoped GROUP BY ALL)
SELECT s.scope, s.subject_id,
       count(*) AS frames,
       count(*) FILTER (old_label = new_label) / frames AS observed,
       coalesce(sum(times), 0) / frames / frames AS expected,
       (observed - expected) / nullif(1 - expected, 0) AS kappa
FROM scoped s
LEFT JOIN given g
       ON g.scope = s.scope AND g.subject_id IS NOT DISTINCT FROM s.subject_id
      AND g.label = s.old_label
GROUP BY s.scope, s.subject_id
