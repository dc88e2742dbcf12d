WITH clips AS {{clip_frames}},
changes AS (
    SELECT b.file, b.frame AS moment,
           a.automation_level AS from_level, b.automation_level AS to_level
    FROM clips a
    JOIN clips b ON b.file = a.file AND b.frame = a.frame + 1
    WHERE a.automation_level <> b.automation_level
)
SELECT from_level, to_level, CAST(floor((frame - moment) / 30) AS INTEGER) AS offset_s,
       count(DISTINCT (file, moment)) AS n_changes,
       count(*) AS frames,
       count(*) FILTER (label = 'road') / frames AS road_share
FROM changes
JOIN {{frame_labels}} USING (file)
WHERE source = 'mediation' AND frame BETWEEN moment - 150 AND moment + 149
GROUP BY 1, 2, 3
