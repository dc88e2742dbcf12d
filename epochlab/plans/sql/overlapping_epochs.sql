WITH epochs AS {{coded_epochs}},
counted AS (
    SELECT a.trip_label_share, a.start_frame,
           count(*) - 1 AS n_overlaps,
           min(b.start_frame) = a.start_frame AS opens
    FROM epochs a
    JOIN epochs b
      ON a.trip_label_share = b.trip_label_share AND abs(a.start_frame - b.start_frame) < 600
    GROUP BY a.trip_label_share, a.start_frame
),
placed AS (
    SELECT *, max(start_frame) FILTER (opens)
              OVER (PARTITION BY trip_label_share ORDER BY start_frame) AS stretch_start
    FROM counted
)
SELECT trip_label_share, start_frame, n_overlaps, stretch_start,
       max(start_frame) OVER stretch + 599 AS stretch_end,
       count(*) OVER stretch AS stretch_epochs
FROM placed
WINDOW stretch AS (PARTITION BY trip_label_share, stretch_start)
