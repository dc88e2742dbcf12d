SELECT in_path,
       regexp_replace(in_path, '_glance\.csv$', '.csv') AS out_path,
       out_path <> in_path AS changed,
       count(*) OVER (PARTITION BY out_path) > 1 AS collision
FROM file_listing
WHERE starts_with(in_path, '/review/annotation/') AND ends_with(in_path, '.csv')
