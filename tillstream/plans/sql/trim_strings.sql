SELECT seq, trim(COLUMNS(* EXCLUDE (seq, price, event_timestamp)), ' '), price, event_timestamp
FROM {{parsed_rows}}
