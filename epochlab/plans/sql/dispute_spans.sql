WITH paired AS {{paired_frames}},
agreed AS (SELECT file, frame, old_label AS label FROM paired WHERE old_label = new_label),
runs AS (
    SELECT file, min(frame) AS first_frame, max(frame) AS last_frame, count(*) AS frames,
           old_label, new_label
    FROM (
        SELECT *, frame - row_number() OVER (
            PARTITION BY file, old_label, new_label ORDER BY frame
        ) AS run
        FROM paired
        WHERE old_label <> new_label
    )
    GROUP BY file, old_label, new_label, run
)
SELECT r.*,
       if(b.label = old_label AND a.label = new_label
              OR b.label = new_label AND a.label = old_label,
          'timing', 'label') AS kind
FROM runs r
LEFT JOIN agreed b ON b.file = r.file AND b.frame = first_frame - 1
LEFT JOIN agreed a ON a.file = r.file AND a.frame = last_frame + 1
