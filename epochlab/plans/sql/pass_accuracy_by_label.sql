WITH labelled AS {{frame_labels}},
compared AS (
    SELECT p.source, p.label AS said, m.label AS truth,
           unnest(list_distinct([p.label, m.label])) AS label
    FROM labelled p
    JOIN labelled m USING (file, frame)
    WHERE p.source IN ('old', 'new') AND m.source = 'mediation'
)
SELECT source, label,
       count(*) FILTER (said = label) AS given,
       count(*) FILTER (truth = label) AS actual,
       count(*) FILTER (said = truth) AS hits,
       hits / nullif(given, 0) AS label_precision,
       hits / nullif(actual, 0) AS label_recall,
       2 * hits / (given + actual) AS f1
FROM compared
GROUP BY source, label
