WITH labelled AS {{frame_labels}},
second_pass AS (SELECT * FROM labelled WHERE source = 'new'),
scores AS (
    SELECT o.file, shift, count(n.frame) AS score
    FROM (SELECT *, unnest(range(-5, 6)) AS shift FROM labelled WHERE source = 'old') o
    LEFT JOIN second_pass n ON n.file = o.file AND n.frame = o.frame + shift AND n.label = o.label
    WHERE o.file IN (SELECT file FROM second_pass)
    GROUP BY o.file, shift
)
SELECT file,
       CAST(first(shift ORDER BY score DESC, abs(shift), shift) AS INTEGER) AS best_shift,
       max(score) AS best_score,
       max(score) FILTER (shift = 0) AS unshifted_score
FROM scores
GROUP BY file
