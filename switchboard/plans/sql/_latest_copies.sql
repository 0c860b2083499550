-- Cleaned rows, one per engagement (latest file, then row), rows without an engagement all kept.
SELECT * FROM (@_cleaned_exports) QUALIFY engagement_id IS NULL
    OR row_number() OVER (PARTITION BY engagement_id ORDER BY source_file DESC, row_no DESC) = 1
