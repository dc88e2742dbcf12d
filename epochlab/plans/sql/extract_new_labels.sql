WITH second_pass AS (
    SELECT * FROM annotation_docs WHERE starts_with(in_path, '/exports/second_pass/')
),
annotation_docs AS (SELECT * FROM second_pass)
SELECT * FROM {{chosen_glance_frames}}
