SELECT row_no, opportunity_name, product, customer, upload_date, stage, volume,
    0 AS expected_closing
FROM snapshot_lines
WHERE stage IN ('Won', 'Lost')
QUALIFY row_number() OVER (PARTITION BY opportunity_name, product ORDER BY upload_date, row_no) = 1
