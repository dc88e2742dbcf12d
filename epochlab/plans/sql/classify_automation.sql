SELECT trip_label_share, frame, automation_level, code_missing FROM {{trip_frames}}
