SELECT * FROM snapshot_lines
QUALIFY row_no = max(row_no) OVER (PARTITION BY opportunity_name, product, upload_date)
