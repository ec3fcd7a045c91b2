SELECT row_id, trim(COLUMNS(* EXCLUDE (row_id)), ' ') FROM title_rows
