-- The data lines of all uploaded CSV files, with each cell read as text, number and whole number.
WITH files AS (
    SELECT in_path,
           [line FOR line IN regexp_split_to_array(ltrim(raw_text, chr(65279)), '\r?\n')
            IF line <> ''] AS lines
    FROM inbox_files
    WHERE ends_with(in_path, '.csv')
),
lines AS (
    SELECT in_path, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line FROM files
),
cells AS (
    SELECT in_path, line_no,
           [trim(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), ' ')
            FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
    FROM lines
)
SELECT d.in_path, d.line_no, h.cells AS titles,
       split_part(d.in_path, '/', -1)[:-5] AS stem,
       [nullif(nullif(cell, ''), 'NA') FOR cell IN d.cells] AS texts,
       [TRY_CAST(cell AS DOUBLE) FOR cell IN d.cells] AS numbers,
       [if(TRY_CAST(cell AS DOUBLE) % 1 = 0, TRY_CAST(cell AS BIGINT), NULL)
        FOR cell IN d.cells] AS wholes,
       [if(regexp_full_match(cell, '[+-]?[0-9]+'), TRY_CAST(cell AS INTEGER), NULL)
        FOR cell IN d.cells] AS codes
FROM cells d
JOIN cells h ON h.in_path = d.in_path AND h.line_no = 0
WHERE d.line_no > 0
