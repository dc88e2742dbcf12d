SELECT old_label, new_label, count(*) AS frames, count(DISTINCT file) AS n_files,
       count(*) / sum(count(*)) OVER (PARTITION BY old_label) AS share_of_old
FROM {{paired_frames}}
GROUP BY old_label, new_label
