SELECT opportunity_name, upload_date,
    count(*) FILTER (product = 'Product_1') AS product_1,
    count(*) FILTER (product = 'Product_2') AS product_2,
    count(*) FILTER (product = 'Product_3') AS product_3,
    count(*) FILTER (product = 'Product_4') AS product_4,
    count(*) FILTER (product = 'Product_5') AS product_5,
    count(*) FILTER (product = 'Product_6') AS product_6,
    count(*) FILTER (product = 'Product_7') AS product_7,
    count(*) FILTER (product = 'Product_8') AS product_8,
    count(*) FILTER (product = 'Product_9') AS product_9,
    count(*) FILTER (product = 'Product_10') AS product_10,
    count(*) FILTER (product = 'Product_11') AS product_11,
    count(*) FILTER (product = 'Product_12') AS product_12,
    count(*) FILTER (NOT regexp_full_match(product, 'Product_([1-9]|1[0-2])')) AS other_products
FROM snapshot_lines
WHERE product IS NOT NULL
GROUP BY ALL
