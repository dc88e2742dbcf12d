WITH counts AS (
    SELECT automation_level, subject_id, label, count(*) AS n,
           n / sum(n) OVER (PARTITION BY automation_level, subject_id) AS subject_share
    FROM {{frame_labels}}
    JOIN {{clip_frames}} USING (file, frame)
    LEFT JOIN trips ON trip_label_share = regexp_replace(file, '_[0-9]+$', '')
    WHERE source = 'mediation' AND automation_level IS NOT NULL
    GROUP BY automation_level, subject_id, label
),
levels AS (
    SELECT automation_level, sum(n) AS level_frames, count(DISTINCT [subject_id]) AS subjects
    FROM counts
    GROUP BY automation_level
)
SELECT automation_level, label, CAST(sum(n) AS BIGINT) AS frames,
       frames / level_frames AS pooled_share,
       sum(subject_share) / subjects AS subject_mean_share
FROM counts
JOIN levels USING (automation_level)
GROUP BY automation_level, label, level_frames, subjects
