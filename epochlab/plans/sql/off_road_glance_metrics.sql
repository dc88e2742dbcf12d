WITH frames AS (
    SELECT *, label IN ('left', 'right', 'mirror', 'down', 'dashboard') AS away,
           frame - row_number() OVER (PARTITION BY file, away ORDER BY frame) AS run
    FROM {{frame_labels}}
    WHERE source = 'mediation'
),
runs AS (
    SELECT file, count(*) FILTER (label = 'road') AS ahead, count(*) FILTER (away) AS look
    FROM frames
    GROUP BY file, away, run
)
SELECT file,
       CAST(sum(ahead) AS BIGINT) AS road_frames,
       CAST(sum(look) AS BIGINT) AS off_road_frames,
       off_road_frames / nullif(road_frames + off_road_frames, 0) AS off_road_share,
       count(*) FILTER (look > 0) AS looks_away,
       count(*) FILTER (look > 60) AS long_looks,
       max(look) / 30 AS longest_look_s
FROM runs
GROUP BY file
