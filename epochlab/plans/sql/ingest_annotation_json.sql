WITH docs AS (
    SELECT in_path, if(json_valid(raw_text), raw_text, 'null') AS doc
    FROM inbox_files
    WHERE in_path LIKE '/inbox/exports/%.json'
),
spans AS (
    SELECT in_path,
           bool_or(json_type(span) <> 'OBJECT'
                   OR json_type(span, '$.span_start') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                   OR json_type(span, '$.span_end') NOT IN ('NULL', 'BIGINT', 'UBIGINT')) AS faulty,
           sum(greatest(0, TRY_CAST(span ->> 'span_end' AS BIGINT)
                           - TRY_CAST(span ->> 'span_start' AS BIGINT))) AS frames
    FROM (SELECT in_path, unnest(json_extract(doc, '$.spans[*]')) AS span FROM docs)
    GROUP BY in_path
)
SELECT in_path,
       CASE WHEN json_type(doc) <> 'OBJECT' OR json_type(doc, '$.spans') NOT IN ('NULL', 'ARRAY')
                 OR faulty THEN 'malformed'
            WHEN (doc ->> 'dataset') IS NULL OR (doc ->> 'filename') IS NULL
                 OR (doc ->> 'spans') IS NULL THEN 'incomplete'
            ELSE 'ok' END AS status,
       if(status = 'ok', doc ->> 'dataset', NULL) AS dataset,
       if(status = 'ok', doc ->> 'filename', NULL) AS filename,
       if(status = 'ok', CAST(json_array_length(doc, '$.spans') AS BIGINT), NULL) AS n_spans,
       if(status = 'ok', CAST(coalesce(frames, 0) AS BIGINT), NULL) AS n_frames
FROM docs
LEFT JOIN spans USING (in_path)
