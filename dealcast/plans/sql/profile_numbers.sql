WITH names AS (
    SELECT unnest(['price', 'amount', 'volume', 'expected_closing', 'upload_date', 'created'])
        AS column_name, unnest(range(6)) AS place
), cells AS (
    SELECT row_no, unnest(range(6)) AS place,
        unnest([price, amount, volume, expected_closing, upload_date - DATE '1970-01-01',
            created - DATE '1970-01-01']) AS x
    FROM snapshot_lines
)
SELECT column_name, count(x) AS value_count, count(row_no) - count(x) AS null_count,
    min(x) AS minimum, quantile_cont(x, 0.25) AS lower_quartile, quantile_cont(x, 0.5) AS median,
    avg(x) AS mean, quantile_cont(x, 0.75) AS upper_quartile, max(x) AS maximum
FROM names LEFT JOIN cells USING (place)
GROUP BY column_name
