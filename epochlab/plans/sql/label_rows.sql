SELECT 'coded' AS source, file, frame, label FROM coded_labels
UNION ALL SELECT 'old', file, frame, label FROM labels_old
UNION ALL SELECT 'new', file, frame, label FROM labels_new
UNION ALL SELECT 'mediation', file, frame, label FROM labels_mediation
