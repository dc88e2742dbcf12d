SELECT in_path, line_no, stem AS file,
       line_no - 1 + TRY_CAST(regexp_extract(stem, '[0-9]+$') AS BIGINT) AS frame,
       numbers[1] AS ts_micro,
       numbers[2] AS vehicle_speed_mph,
       numbers[3] AS steering_wheel_position_deg,
       texts[4] AS automation_level,
       numbers[5] AS lateral_acceleration
FROM {{csv_cells}}
WHERE starts_with(in_path, '/inbox/clips/')
