SELECT e.trip_label_share, start_frame,
       count(frame) AS frames,
       count(*) FILTER (automation_level = 'L0') AS l0_frames,
       count(*) FILTER (automation_level = 'L1') AS l1_frames,
       count(*) FILTER (automation_level = 'L2') AS l2_frames,
       avg(vehicle_speed_mph) FILTER (vehicle_speed_mph BETWEEN 0 AND 200) AS mean_speed_mph,
       avg(abs(steering_wheel_position_deg)) FILTER (isfinite(steering_wheel_position_deg))
           AS mean_abs_steering_deg,
       max(abs(lateral_acceleration)) FILTER (isfinite(lateral_acceleration)) AS max_abs_lateral
FROM {{coded_epochs}} e
LEFT JOIN {{trip_frames}} t
       ON t.trip_label_share = e.trip_label_share
      AND frame BETWEEN start_frame AND start_frame + 599
GROUP BY e.trip_label_share, start_frame
