SELECT seq, file_name, reason, written_id AS event_id
FROM {{screened_rows}} WHERE reason IS NOT NULL
