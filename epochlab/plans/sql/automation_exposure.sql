SELECT subject_id, automation_level,
       count(*) AS frames,
       count(DISTINCT trip_label_share) AS n_trips,
       frames / 108000 AS driven_hours,
       coalesce(sum(vehicle_speed_mph) FILTER (vehicle_speed_mph BETWEEN 0 AND 200), 0) / 108000
           AS miles
FROM {{trip_frames}}
LEFT JOIN trips USING (trip_label_share)
GROUP BY subject_id, automation_level
