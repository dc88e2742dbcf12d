SELECT file, count(*) AS n, bool_or(bad_frame) AS bad_frames,
       CASE WHEN bool_or(bad_match) THEN true
            WHEN count(bad_match) = count(*) THEN false END AS bad_matches
FROM {{align_frames}}
GROUP BY file
