SELECT file_name, landed_at, length(file_text)::INT AS characters FROM documents_of_files WHERE NOT readable
