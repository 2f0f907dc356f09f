-- uses: monthly_revenue
WITH numbered AS (
    SELECT *, (year(month_start) * 12 + month(month_start) - 2) // 3 AS quarter_no
    FROM monthly_revenue
), spanned AS (
    SELECT model_name, upload_date,
        unnest(generate_series(min(quarter_no), max(quarter_no))) AS quarter_no
    FROM numbered GROUP BY model_name, upload_date
)
SELECT model_name, upload_date, make_date(quarter_no // 4, quarter_no % 4 * 3 + 2, 1)
        AS quarter_start,
    (quarter_no // 4 + 1)::INT AS fiscal_year, (quarter_no % 4 + 1)::INT AS fiscal_quarter,
    coalesce(sum(guessed), 0) AS guessed, coalesce(sum(weighted), 0) AS weighted,
    coalesce(sum(unweighted), 0) AS unweighted, coalesce(sum(actual), 0) AS actual
FROM spanned LEFT JOIN numbered USING (model_name, upload_date, quarter_no)
GROUP BY model_name, upload_date, quarter_no
