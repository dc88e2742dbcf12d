SELECT in_path, dataset, filename, frame, label FROM {{annotated_frames}}
