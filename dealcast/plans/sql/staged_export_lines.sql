-- uses: matched_export_rows
SELECT min(row_no) AS row_no, * EXCLUDE (row_no)
FROM matched_export_rows
WHERE upload_date IS NOT NULL
GROUP BY ALL
