SELECT file,
       count(*) AS disputes,
       count(*) FILTER (mediated_label = d.old_label) AS for_old,
       count(*) FILTER (mediated_label = d.new_label) AS for_new,
       count(mediated_label) - for_old - for_new AS for_neither,
       count(*) - count(mediated_label) AS undecided
FROM {{paired_frames}} d
LEFT JOIN {{upsert_decisions}} USING (file, frame)
WHERE d.old_label <> d.new_label
GROUP BY file
