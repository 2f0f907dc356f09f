SELECT row_number() OVER (ORDER BY upload_date, opportunity_name, product NULLS LAST, row_no) - 1
    AS line_index, *
FROM snapshot_lines
