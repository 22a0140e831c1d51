SELECT * EXCLUDE (reason) FROM {{screened_batches}} WHERE reason IS NULL
