WITH counts AS (
    SELECT label, count(*) AS pool_rows, count(r.file) AS sample_rows
    FROM coded_labels c
    LEFT JOIN (SELECT DISTINCT file FROM {{roster_files}}) r
           ON r.file = regexp_replace(c.file, '_glance', '')
    GROUP BY label
)
SELECT *,
       pool_rows / sum(pool_rows) OVER () AS pool_share,
       sample_rows / nullif(sum(sample_rows) OVER (), 0) AS sample_share,
       sample_share / pool_share AS ratio
FROM counts
