-- The landed files that are input.
SELECT * FROM landing_files WHERE left(file_name, 1) NOT IN ('.', '_')
