SELECT * FROM {{parsed_rows}} WHERE COLUMNS(* EXCLUDE (price)) IS NOT NULL
