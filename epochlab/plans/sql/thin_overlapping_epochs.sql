WITH RECURSIVE epochs AS {{coded_epochs}},
chosen AS (
    SELECT trip_label_share, min(start_frame) AS kept_start FROM epochs GROUP BY trip_label_share
    UNION ALL
    SELECT e.trip_label_share, min(e.start_frame)
    FROM chosen c
    JOIN epochs e ON e.trip_label_share = c.trip_label_share AND e.start_frame >= c.kept_start + 600
    GROUP BY e.trip_label_share
)
SELECT e.trip_label_share, start_frame, start_frame = kept_start AS kept, kept_start
FROM epochs e
ASOF JOIN chosen c ON e.trip_label_share = c.trip_label_share AND e.start_frame >= c.kept_start
