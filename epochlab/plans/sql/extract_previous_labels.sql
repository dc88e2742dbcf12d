WITH named AS (
    SELECT *, nullif(regexp_extract(in_path, '([0-9]+_b[0-9]+)\.json$', 1), '') AS id
    FROM annotation_docs
),
annotation_docs AS (
    SELECT *
    FROM named
    WHERE replace(id, 'b', '') IN (SELECT sample_id FROM {{roster_files}})
      AND id IN (
          SELECT regexp_extract(file, '[0-9]+_b[0-9]+$')
          FROM file_listing
          WHERE starts_with(in_path, '/clips/ct6_baseline/')
      )
)
SELECT * FROM {{chosen_glance_frames}}
