-- Kept detail rows of the banded report with customer and product carried
-- down from the header rows above them, per report file in line order.
WITH fr_rows AS (
    SELECT *,
        coalesce(marker = 'Customer Number:', false) AS is_customer,
        coalesce(substr(marker, 4, 1) = '/', false) AS is_product,
        coalesce(marker IN ('2020'), false) AS is_kept
    FROM sales_report
),
fr_filled AS (
    SELECT *,
        last_value(CASE WHEN is_customer THEN period END IGNORE NULLS) OVER w AS account_number,
        last_value(CASE WHEN is_customer THEN sale_date END IGNORE NULLS) OVER w AS account_name,
        last_value(CASE WHEN is_product THEN marker END IGNORE NULLS) OVER w AS product_id,
        last_value(CASE WHEN is_product THEN period END IGNORE NULLS) OVER w AS product_name
    FROM fr_rows
    WINDOW w AS (PARTITION BY report_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT report_file, line_no, period, doc_type, sale_date, txn_number, location, salesperson, quantity,
       sales_amount, sales_returns, account_number, account_name, product_id, product_name
FROM fr_filled WHERE is_kept
