WITH numbered AS (
    SELECT *,
           frame - row_number() OVER (
               PARTITION BY trip_label_share, automation_level ORDER BY frame
           ) AS run
    FROM {{trip_frames}}
),
runs AS (
    SELECT trip_label_share, automation_level, min(frame) AS first_frame, max(frame) AS last_frame,
           count(*) AS frames, count(*) FILTER (code_missing) AS defaulted_frames
    FROM numbered
    GROUP BY trip_label_share, automation_level, run
)
SELECT r.trip_label_share, first_frame, last_frame, frames, r.automation_level,
       p.automation_level AS previous_level, defaulted_frames
FROM runs r
LEFT JOIN numbered p ON p.trip_label_share = r.trip_label_share AND p.frame = first_frame - 1
