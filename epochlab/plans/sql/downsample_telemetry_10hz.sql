SELECT trip_label_share, start_frame, CAST((frame - start_frame) // 3 AS INTEGER) AS tick,
       arg_min(ts_micro, frame) FILTER (NOT isnan(ts_micro)) AS ts_micro,
       arg_min(vehicle_speed_mph, frame) FILTER (NOT isnan(vehicle_speed_mph)) AS vehicle_speed_mph,
       arg_min(steering_wheel_position_deg, frame) FILTER (NOT isnan(steering_wheel_position_deg))
           AS steering_wheel_position_deg,
       arg_min(automation_level, frame) AS automation_level,
       arg_min(lateral_acceleration, frame) FILTER (NOT isnan(lateral_acceleration))
           AS lateral_acceleration
FROM {{coded_epochs}}
JOIN {{trip_frames}} USING (trip_label_share)
WHERE frame BETWEEN start_frame AND start_frame + 599
GROUP BY 1, 2, 3
