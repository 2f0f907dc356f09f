-- Every movement row with each stage of its deal and date, under the standard names.
WITH stages AS (
    SELECT DISTINCT s.op_opportunity, s.dt_date, coalesce(a.stage, s.sg_stage) AS stage
    FROM stage_export s LEFT JOIN stage_aliases a ON a.raw_label = s.sg_stage
), date_texts AS (
    SELECT DISTINCT unnest([dt_date, estimated_close, created_on]) AS spelled FROM movement_export
), dates AS (
    SELECT spelled, try_strptime(spelled, '%d.%m.%Y')::DATE AS meant
    FROM date_texts
    WHERE regexp_full_match(spelled, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
        AND spelled NOT LIKE '%.0000'
)
SELECT m.row_no, uploaded.meant AS upload_date, m.op_opportunity AS opportunity_name, m.industry,
    m.region_n AS region, m.account AS customer, m.ca_campaign AS campaign, m.customer_type,
    m.own_owner AS owner, s.stage, m.product_code AS product, m.price, m.quantity AS amount,
    m.line_value AS volume, (closing.meant - uploaded.meant)::INT AS expected_closing,
    opened.meant AS created
FROM movement_export m
JOIN stages s USING (op_opportunity, dt_date)
LEFT JOIN dates uploaded ON uploaded.spelled = m.dt_date
LEFT JOIN dates closing ON closing.spelled = m.estimated_close
LEFT JOIN dates opened ON opened.spelled = m.created_on
