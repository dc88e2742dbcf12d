WITH files AS (
    SELECT *, regexp_replace(in_path, '[^/]*$', '') AS folder,
           regexp_replace(file, '_glance', '') AS epoch
    FROM file_listing
    WHERE ends_with(in_path, '.csv')
)
SELECT c.file, c.in_path AS can_path, o.in_path AS old_path, n.in_path AS new_path,
       m.in_path AS mediation_path
FROM files c
LEFT JOIN files o ON o.epoch = c.file AND o.folder = '/review/annotation/archive/previous/'
LEFT JOIN files n ON n.epoch = c.file AND n.folder = '/review/annotation/archive/new/'
LEFT JOIN files m ON m.epoch = c.file AND m.folder = '/review/annotation/'
WHERE c.folder = '/review/can/'
