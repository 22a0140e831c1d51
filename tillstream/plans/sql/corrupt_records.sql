SELECT file_name, line_no, corrupt_record, fault FROM {{records}} WHERE fault IS NOT NULL
