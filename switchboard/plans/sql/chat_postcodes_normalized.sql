-- Per export row, the cleaned postcode and the text before its last space.
WITH c AS (SELECT source_file, row_no, engagement_id, survey_postcode AS postcode FROM (@_cleaned_exports))
SELECT source_file, row_no, engagement_id, postcode,
    regexp_replace(CASE WHEN strpos(postcode, ' ') > 0 THEN left(postcode, length(postcode) - strpos(reverse(postcode), ' ')) ELSE '' END, '^\s+|\s+$', '', 'g') AS outward
FROM c
