SELECT in_path, line_no,
       texts[list_position(titles, 'file')] AS file,
       wholes[list_position(titles, 'frame')] AS frame,
       texts[list_position(titles, 'old_label')] AS old_label,
       texts[list_position(titles, 'new_label')] AS new_label,
       texts[list_position(titles, 'mediated_label')] AS mediated_label,
       CASE WHEN file IS NULL OR frame IS NULL THEN 'invalid'
            WHEN mediated_label IS NULL THEN 'undecided'
            ELSE 'decided' END AS status
FROM {{csv_cells}}
WHERE starts_with(in_path, '/inbox/review/')
  AND list_has_all(titles, ['file', 'frame', 'old_label', 'new_label', 'mediated_label'])
