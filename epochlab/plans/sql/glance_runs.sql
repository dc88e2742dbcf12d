SELECT file, row_number() OVER in_order AS glance_no, label, first_frame, last_frame,
       (last_frame - first_frame + 1) / 30 AS duration_s,
       lag(last_frame) OVER in_order IS DISTINCT FROM first_frame - 1
           OR lead(first_frame) OVER in_order IS DISTINCT FROM last_frame + 1 AS censored
FROM {{label_runs}}
WHERE source = 'mediation'
WINDOW in_order AS (PARTITION BY file ORDER BY first_frame)
