SELECT file,
       count(*) AS frames,
       count(*) FILTER (automation_level = 'L0') AS l0_frames,
       count(*) FILTER (automation_level = 'L1') AS l1_frames,
       count(*) FILTER (automation_level = 'L2') AS l2_frames,
       frames = 600 AS complete
FROM {{cut_telemetry_clips}}
GROUP BY file
