WITH files AS (SELECT *, regexp_replace(in_path, '[^/]*$', '') AS folder FROM file_listing),
arrivals AS (
    SELECT folder,
           if(folder = '/review/can/', file, regexp_replace(file, '_glance', '')) AS epoch,
           min(modified_at) AS arrived_at
    FROM files
    WHERE ends_with(in_path, '.csv')
      AND folder IN ('/review/can/', '/review/annotation/archive/previous/',
                     '/review/annotation/archive/new/', '/review/annotation/')
    GROUP BY 1, 2
)
SELECT epoch AS file, CAST(count(*) AS INTEGER) AS sources, min(arrived_at) AS first_seen,
       if(sources = 4, max(arrived_at), NULL) AS ready_at
FROM arrivals
GROUP BY epoch
