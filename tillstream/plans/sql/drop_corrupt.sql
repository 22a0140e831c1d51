SELECT * FROM {{parsed_rows}}
