-- uses: checked_fact_rows
SELECT * FROM checked_fact_rows WHERE missing_dimensions IS NOT NULL
