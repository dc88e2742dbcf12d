WITH latest AS (
    SELECT regexp_replace(split_part(in_path, '/', -1)[:-5], '_glance', '') AS file,
           first(in_path ORDER BY received_at DESC, in_path DESC) AS upload
    FROM inbox_files
    WHERE in_path LIKE '/inbox/labels/%.csv'
    GROUP BY 1
)
SELECT file, in_path, wholes[1] AS frame, texts[2] AS label
FROM latest
JOIN {{csv_cells}} ON in_path = upload
