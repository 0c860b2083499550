-- Sheet names before the consortium section (its heading row dropped too), commas removed and stripped.
SELECT row_no, regexp_replace(replace(rd_name, ',', ''), '^\s+|\s+$', '', 'g') AS name
FROM contact_sheet
WHERE rd_name IS NOT NULL
  AND row_no < (SELECT MIN(row_no) FROM contact_sheet WHERE rd_name = 'Consortia') - 1
