SELECT file, frame, count(*) AS saves, count(DISTINCT [mediated_label]) AS verdicts,
       verdicts > 1 AS conflicting
FROM (SELECT * FROM decisions QUALIFY saved_at = max(saved_at) OVER (PARTITION BY file, frame))
WHERE file IS NOT NULL AND frame IS NOT NULL
GROUP BY file, frame
HAVING count(*) > 1
