SELECT path AS doc_id, 'runbooks' AS source, regexp_extract(path, '[^/]*$') AS file_name, title, body AS text FROM playbooks
