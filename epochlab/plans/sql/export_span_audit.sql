WITH offsets AS (
    SELECT in_path, unnest(range(span.span_start, span.span_end)) AS place
    FROM (SELECT in_path, unnest(spans) AS span FROM annotation_docs)
),
docs AS (
    SELECT in_path, coalesce(len(spans), 0) AS n_spans,
           n_spans - coalesce(len([s FOR s IN spans IF s.span_end > s.span_start]), 0)
               AS broken_spans
    FROM annotation_docs
)
SELECT in_path, n_spans, broken_spans,
       count(place) AS covered,
       count(place) FILTER (layers > 1) AS doubled,
       count(place) FILTER (place NOT BETWEEN 0 AND 599) AS outside,
       600 - covered + outside AS uncovered,
       broken_spans + doubled + outside + uncovered = 0 AS clean
FROM docs
LEFT JOIN (SELECT in_path, place, count(*) AS layers FROM offsets GROUP BY ALL) USING (in_path)
GROUP BY in_path, n_spans, broken_spans
