SELECT subject_id,
       count(*) AS coded,
       count(*) FILTER (n_videos = 2) AS two_videos,
       count(*) FILTER (s.eligible) AS eligible,
       count(DISTINCT trip_id) FILTER (s.eligible) AS n_trips,
       count(sample_id) AS delivered,
       count(sample_id) FILTER (NOT s.eligible) AS delivered_ineligible,
       count(*) FILTER (s.eligible) >= 12 AS meets_quota
FROM {{screen_coded_epochs}} s
LEFT JOIN (SELECT DISTINCT sample_id FROM {{roster_files}}) ON sample_id = clip_id
GROUP BY subject_id
