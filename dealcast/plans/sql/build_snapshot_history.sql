WITH days AS (
    SELECT opportunity_name, stage AS registered,
        unnest(range(created, DATE '2020-01-01', INTERVAL 1 DAY))::DATE AS upload_date
    FROM deal_register
), uploads AS (
    SELECT d.opportunity_name, d.upload_date, d.registered,
        coalesce(first(c.stage ORDER BY c.changed_on DESC, c.change_id DESC), d.registered) AS stage
    FROM days d
    LEFT JOIN stage_changes c ON c.opportunity_name = d.opportunity_name
        AND c.changed_on <= d.upload_date AND c.stage IS NOT NULL
    WHERE isodow(d.upload_date) = 4
    GROUP BY d.opportunity_name, d.upload_date, d.registered
), weeks AS (
    SELECT *, lag(stage, 1, registered) OVER (PARTITION BY opportunity_name ORDER BY upload_date)
        AS last_stage
    FROM uploads
)
SELECT w.upload_date, opportunity_name, industry, region, customer, campaign, customer_type, owner,
    w.stage, product, price, amount, price * amount AS volume, default_days AS expected_closing,
    created, w.last_stage
FROM weeks w
JOIN deal_register r USING (opportunity_name)
JOIN deal_products USING (opportunity_name)
LEFT JOIN price_list USING (product)
LEFT JOIN stage_catalog c ON c.stage = r.stage
WHERE NOT coalesce(w.stage IN ('Won', 'Lost') AND w.stage = w.last_stage, false)
