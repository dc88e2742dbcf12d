WITH steps AS (
    SELECT *,
           ts_micro - lag(ts_micro) OVER (PARTITION BY trip_label_share ORDER BY ts_micro) AS step
    FROM telemetry
    WHERE ts_micro BETWEEN 0 AND 9e15 AND NOT isnan(ts_micro)
),
numbered AS (
    SELECT *,
           count(*) FILTER (step > 60e6) OVER (PARTITION BY trip_label_share ORDER BY ts_micro)
               AS drive
    FROM steps
)
SELECT trip_label_share, min(ts_micro) AS first_ts_micro, max(ts_micro) AS last_ts_micro,
       min(line_no) - 1 AS first_frame, max(line_no) - 1 AS last_frame, count(*) AS n_rows
FROM numbered
GROUP BY trip_label_share, drive
