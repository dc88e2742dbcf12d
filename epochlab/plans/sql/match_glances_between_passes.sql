WITH glances AS {{label_runs}}
SELECT o.file, o.label, o.first_frame, o.last_frame,
       if(n.file IS NULL, 0,
          least(o.last_frame, n.last_frame) - greatest(o.first_frame, n.first_frame) + 1)
           AS shared_frames,
       n.first_frame - o.first_frame AS onset_shift,
       n.last_frame - o.last_frame AS end_shift
FROM (SELECT * FROM glances WHERE source = 'old') o
LEFT JOIN (SELECT * FROM glances WHERE source = 'new') n
       ON n.file = o.file AND n.label = o.label
      AND n.first_frame <= o.last_frame AND n.last_frame >= o.first_frame
QUALIFY row_number() OVER (
    PARTITION BY o.file, o.first_frame ORDER BY shared_frames DESC, n.first_frame
) = 1
