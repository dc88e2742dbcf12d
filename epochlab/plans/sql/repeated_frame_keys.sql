SELECT source, regexp_replace(file, '_glance', '') AS file, frame,
       count(*) AS n_rows,
       count(DISTINCT [label]) AS n_labels,
       n_labels > 1 AS conflicting
FROM {{label_rows}}
WHERE frame IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 1
