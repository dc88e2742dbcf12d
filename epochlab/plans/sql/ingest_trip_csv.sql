SELECT in_path, stem AS trip_label_share, line_no - 1 AS frame,
       numbers[list_position(titles, 'ts_micro')] AS ts_micro,
       numbers[list_position(titles, 'vehicle_speed_mph')] AS vehicle_speed_mph,
       numbers[list_position(titles, 'steering_wheel_position_deg')] AS steering_wheel_position_deg,
       numbers[list_position(titles, 'lateral_acceleration')] AS lateral_acceleration,
       codes[list_position(titles, 'acc_active')] AS acc_active,
       codes[list_position(titles, 'lkas_mode')] AS lkas_mode
FROM {{csv_cells}}
WHERE starts_with(in_path, '/inbox/can/')
  AND list_has_all(titles, ['ts_micro', 'vehicle_speed_mph', 'steering_wheel_position_deg',
                            'lateral_acceleration', 'acc_active', 'lkas_mode'])
