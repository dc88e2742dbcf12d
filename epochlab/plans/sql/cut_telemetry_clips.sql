SELECT file, frame, ts_micro, vehicle_speed_mph, steering_wheel_position_deg, automation_level,
       lateral_acceleration
FROM {{roster_epochs}}
JOIN {{trip_frames}} USING (trip_label_share)
WHERE frame BETWEEN start_frame AND start_frame + 599
