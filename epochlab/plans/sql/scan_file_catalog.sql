WITH visible AS (
    SELECT in_path,
           regexp_replace(split_part(in_path, '/', -1), '\.[^.]*$', '') AS file,
           strlen(raw_text) AS size_bytes
    FROM inbox_files
    WHERE starts_with(in_path, '/inbox/') AND raw_text <> ''
      AND NOT regexp_matches(in_path, '/[._]')
)
SELECT 'everything' AS listing, * FROM visible
UNION ALL
SELECT 'flat_csv', * FROM visible WHERE regexp_full_match(in_path, '/inbox/can/[^/]*csv[^/]*')
UNION ALL
SELECT 'deep_json', * FROM visible WHERE in_path LIKE '/inbox/exports/%json'
