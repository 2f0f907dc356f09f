-- uses: drop_repeated_closes
WITH mixes AS (
    SELECT opportunity_name, upload_date,
        coalesce(list(product ORDER BY product) FILTER (product IS NOT NULL), []) AS products
    FROM drop_repeated_closes GROUP BY ALL
), rolled_up AS (
    SELECT min(row_no) AS snapshot_id, upload_date, opportunity_name, industry, region, customer,
        campaign, customer_type, owner, stage, last_stage, expected_closing, created,
        if(stage IN ('Won', 'Lost'), stage, 'Open') AS stage_simple,
        count(*) AS line_count, coalesce(sum(volume), 0) AS volume
    FROM drop_repeated_closes
    WHERE COLUMNS(* EXCLUDE (product, price, amount, volume)) IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM rolled_up JOIN mixes USING (opportunity_name, upload_date)
