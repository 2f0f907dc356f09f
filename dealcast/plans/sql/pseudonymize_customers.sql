WITH firsts AS (
    SELECT *,
        min(row_no) OVER (PARTITION BY customer) AS customer_first,
        min(row_no) OVER (PARTITION BY opportunity_name) AS deal_first
    FROM snapshot_lines
)
SELECT * EXCLUDE (customer_first, deal_first) REPLACE (
    'Customer_' || (dense_rank() OVER (ORDER BY customer_first) - 1) AS customer,
    'Opportunity_Name_' || (dense_rank() OVER (ORDER BY deal_first) - 1) AS opportunity_name
)
FROM firsts
