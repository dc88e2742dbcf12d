WITH counts AS (
    SELECT source, label, count(*) AS n_rows, count(DISTINCT file) AS n_files,
           sum(count(*)) OVER (PARTITION BY label) AS uses,
           translate(trim(label, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS alike
    FROM {{label_rows}}
    WHERE label IS NOT NULL
    GROUP BY source, label
)
SELECT source, label, n_rows, n_files,
       first_value(label) OVER (PARTITION BY alike ORDER BY uses DESC, label) AS usual_spelling,
       label <> usual_spelling AS is_variant
FROM counts
