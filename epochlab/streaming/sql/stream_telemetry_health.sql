SELECT trip_label_share, CAST(floor(ts_micro) AS BIGINT) // 20000000 * 20 AS window_start_s,
       count(*) AS n_rows,
       count(DISTINCT ts_micro) AS readings,
       n_rows - count(*) FILTER (
           NOT (code_missing OR isnan(vehicle_speed_mph) OR isnan(steering_wheel_position_deg)
                OR isnan(lateral_acceleration))
       ) AS incomplete
FROM {{trip_frames}}
WHERE ts_micro BETWEEN 0 AND 9e15 AND NOT isnan(ts_micro)
GROUP BY 1, 2
