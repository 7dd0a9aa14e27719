-- uses: checked_records
SELECT file_path, record_no, reason, column_name FROM checked_records WHERE reason IS NOT NULL
