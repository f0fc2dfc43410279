-- uses: tri_numbered_reports
UNPIVOT (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM tri_numbered_reports)
ON COLUMNS(* EXCLUDE (row_no)) INTO NAME name VALUE text
