SELECT * FROM {{summarize_annotation_epochs}}
