SELECT row_number() OVER () AS row_no, * FROM tri_reports
