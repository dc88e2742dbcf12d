WITH steps AS (
    SELECT trip_label_share, line_no,
           ts_micro - lag(ts_micro) OVER in_order AS step,
           line_no - lag(line_no) OVER in_order AS lines
    FROM telemetry
    WHERE isfinite(ts_micro)
    WINDOW in_order AS (PARTITION BY trip_label_share ORDER BY line_no)
)
SELECT trip_label_share,
       count(*) AS n_lines,
       count(*) - count(steps.line_no) AS untimed,
       count(*) FILTER (step = 0) AS repeats,
       count(*) FILTER (step < 0) AS backward,
       count(*) FILTER (step > 50000 * lines) AS gaps,
       max(step) AS longest_step_us
FROM telemetry
LEFT JOIN steps USING (trip_label_share, line_no)
GROUP BY trip_label_share
