WITH folders(place, folder) AS (
    VALUES (1, 'videos/4-panel'), (2, 'can/30hz'), (3, 'can_10hz'), (4, 'annotation/previous_10hz'),
           (5, 'annotation/previous_30hz'), (6, 'annotation/new_30hz')
),
assets AS (
    SELECT regexp_replace(file, '_\pL+$', '') AS epoch,
           regexp_extract(in_path, '^/delivery/(.*)/[^/]*$', 1) AS folder,
           sum(size_bytes) AS bytes
    FROM file_listing
    WHERE size_bytes > 0
    GROUP BY ALL
)
SELECT file,
       CAST(count(bytes) AS INTEGER) AS present,
       coalesce(string_agg(f.folder, ',' ORDER BY place) FILTER (bytes IS NULL), '') AS missing,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS asset_bytes
FROM {{roster_epochs}}
JOIN folders f ON true
LEFT JOIN assets a ON a.epoch = file AND a.folder = f.folder
GROUP BY file
