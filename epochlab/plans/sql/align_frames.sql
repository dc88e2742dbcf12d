SELECT file, frame, ts_micro, vehicle_speed_mph, steering_wheel_position_deg, automation_level,
       lateral_acceleration, old_label, new_label, mediation_label,
       coalesce(rank_1, rank_2, rank_3, 4) AS source_rank,
       ts_micro IS NULL OR isnan(ts_micro)
           OR old_label IS NULL OR new_label IS NULL OR mediation_label IS NULL AS bad_frame,
       old_label <> new_label AS bad_match
FROM (SELECT *, 1 AS rank_1 FROM {{clip_frames}})
FULL JOIN (
    SELECT regexp_replace(file, '_glance', '') AS file, frame, label AS old_label, 2 AS rank_2
    FROM labels_old
) USING (file, frame)
FULL JOIN (
    SELECT regexp_replace(file, '_glance', '') AS file, frame, label AS new_label, 3 AS rank_3
    FROM labels_new
) USING (file, frame)
FULL JOIN (
    SELECT regexp_replace(file, '_glance', '') AS file, frame, label AS mediation_label
    FROM labels_mediation
) USING (file, frame)
WHERE file IN (SELECT file FROM telemetry_clips)
