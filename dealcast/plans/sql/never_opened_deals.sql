SELECT opportunity_name, count(*) AS line_count, min(upload_date) AS first_upload,
    max(upload_date) AS last_upload, bool_or(stage = 'Won') AS ever_won
FROM snapshot_lines
GROUP BY opportunity_name
HAVING count(*) = count(*) FILTER (stage IN ('Won', 'Lost'))
