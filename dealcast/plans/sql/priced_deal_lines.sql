WITH deals AS (
    SELECT *, created + ((11 - isodow(created)) % 7)::INT AS upload_date FROM deal_register
)
SELECT opportunity_name, product, amount, price, price * amount AS volume, stage, upload_date,
    default_days AS expected_closing, upload_date + default_days AS expected_close_date
FROM deal_products
JOIN deals USING (opportunity_name)
LEFT JOIN price_list USING (product)
LEFT JOIN stage_catalog USING (stage)
