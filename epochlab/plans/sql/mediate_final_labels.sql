SELECT file, frame, mediated_label AS label FROM {{apply_decisions}}
