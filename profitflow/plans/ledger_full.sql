-- The full-profile ledger in plain SQL (DuckDB dialect) over the raw tables
-- sales_report, usd_invoices, fx_rates and product_costs.  Money sums are
-- exact over values rounded to 1e-6, as in the DataFrame plan.
WITH lf_rows AS (
    SELECT
        report_file, line_no, marker, period, doc_type, sale_date, txn_number, location,
        salesperson, quantity, sales_amount, sales_returns,
        coalesce(marker = 'Customer Number:', false) AS is_customer,
        coalesce(substr(marker, 4, 1) = '/', false) AS is_product,
        coalesce(marker IN ('2020'), false) AS is_kept
    FROM sales_report
),
lf_marked AS (
    SELECT *,
        CASE WHEN is_customer THEN period END AS h_account_number,
        CASE WHEN is_customer THEN sale_date END AS h_account_name,
        CASE WHEN is_product THEN marker END AS h_product_id,
        CASE WHEN is_product THEN period END AS h_product_name
    FROM lf_rows
    WHERE is_customer OR is_product OR is_kept
),
lf_filled AS (
    SELECT *,
        last_value(h_account_number IGNORE NULLS) OVER w AS account_number,
        last_value(h_account_name IGNORE NULLS) OVER w AS account_name,
        last_value(h_product_id IGNORE NULLS) OVER w AS product_id,
        last_value(h_product_name IGNORE NULLS) OVER w AS product_name
    FROM lf_marked
    WINDOW w AS (PARTITION BY report_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
lf_text AS (
    SELECT *,
        trim(replace(quantity, ',', '')) AS q_text,
        trim(replace(sales_amount, ',', '')) AS a_text,
        trim(replace(sales_returns, ',', '')) AS r_text,
        CASE WHEN starts_with(txn_number, 'IN') THEN substr(txn_number, 8) ELSE substr(txn_number, 10) END AS t_text,
        CASE WHEN regexp_matches(sale_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
             THEN try_strptime(sale_date, '%d/%m/%Y')::DATE END AS d_value
    FROM lf_filled
    WHERE is_kept
),
lf_valid AS (
    SELECT * FROM lf_text
    WHERE coalesce(regexp_matches(a_text, '^-?[0-9]+(\.[0-9]+)?$') OR a_text = '', true)
      AND coalesce(regexp_matches(r_text, '^-?[0-9]+(\.[0-9]+)?$') OR r_text = '', true)
      AND coalesce(regexp_matches(q_text, '^-?[0-9]+(\.[0-9]+)?$') OR q_text = '', true)
      AND (coalesce(trim(sale_date) = '', true) OR d_value IS NOT NULL)
      AND coalesce(regexp_matches(t_text, '^[0-9]+$') AND try_cast(t_text AS BIGINT) IS NOT NULL, false)
),
lf_lines AS (
    SELECT DISTINCT
        d_value AS sale_date,
        try_cast(t_text AS BIGINT) AS txn_number,
        CASE WHEN location = '118ENT' THEN 'RET118' ELSE location END AS location,
        salesperson,
        CASE WHEN regexp_matches(q_text, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(q_text AS DOUBLE) END AS quantity,
        CASE WHEN regexp_matches(a_text, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(a_text AS DOUBLE) END AS sales_amount,
        CASE WHEN regexp_matches(r_text, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(r_text AS DOUBLE) END AS sales_returns,
        account_number, account_name, product_name, product_id
    FROM lf_valid
),
lf_register AS (
    SELECT inv_num,
        CASE WHEN regexp_matches(trim(replace(usd, ',', '')), '^-?[0-9]+(\.[0-9]+)?$')
             THEN CAST(trim(replace(usd, ',', '')) AS DOUBLE) END AS usd_amount
    FROM (
        SELECT *, row_number() OVER (PARTITION BY inv_num ORDER BY register_file, line_no) AS pos
        FROM usd_invoices
    ) WHERE pos = 1
),
lf_rates AS (
    SELECT DISTINCT
        CASE WHEN regexp_matches(rate_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
             THEN try_strptime(rate_date, '%d/%m/%Y')::DATE END AS rate_date,
        fx_rate
    FROM fx_rates
),
lf_costs AS (
    SELECT product_id, real_cost FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) AS pos
        FROM product_costs
    ) WHERE pos = 1
),
lf_enriched AS (
    SELECT l.*, r.usd_amount,
        CASE WHEN r.r_match THEN 'USD' ELSE 'RTGS' END AS currency,
        x.fx_rate, c.real_cost
    FROM lf_lines l
    LEFT JOIN (SELECT *, true AS r_match FROM lf_register) r ON l.txn_number = r.inv_num
    LEFT JOIN lf_rates x ON l.sale_date IS NOT DISTINCT FROM x.rate_date
    LEFT JOIN lf_costs c ON l.product_id IS NOT DISTINCT FROM c.product_id
),
lf_income AS (
    SELECT *,
        CASE WHEN currency = 'USD' THEN usd_amount / 1.145::DOUBLE ELSE sales_amount / nullif(fx_rate, 0) END AS income
    FROM lf_enriched
),
lf_totals AS (
    SELECT txn_number,
        coalesce(CAST(sum(CAST(floor(sales_amount * 1000000 + 0.5) AS DECIMAL(38, 0))) AS DOUBLE) / 1000000, 0.0) AS invoice_total
    FROM lf_income WHERE currency = 'USD'
    GROUP BY txn_number
),
lf_shared AS (
    SELECT i.*,
        CASE WHEN currency = 'USD' THEN (sales_amount / nullif(t.invoice_total, 0)) * income ELSE income END AS shared_income,
        length(CAST(i.txn_number AS VARCHAR)) < 5 AS credit,
        coalesce(starts_with(i.product_id, 'LAB'), false) AS labour
    FROM lf_income i LEFT JOIN lf_totals t ON i.txn_number = t.txn_number
),
lf_profit AS (
    SELECT *,
        CASE WHEN credit THEN -(sales_returns / nullif(fx_rate, 0)) ELSE shared_income END AS line_income_v,
        CASE WHEN labour THEN 0.0::DOUBLE ELSE real_cost END AS real_cost_v
    FROM lf_shared
)
SELECT
    sale_date, txn_number, location, salesperson,
    coalesce(quantity, 0.0::DOUBLE) AS quantity,
    sales_amount, sales_returns, account_number, account_name, product_name, product_id,
    usd_amount, currency, fx_rate,
    real_cost_v AS real_cost,
    income,
    line_income_v AS line_income,
    CASE WHEN credit THEN 0.0::DOUBLE ELSE line_income_v - real_cost_v END AS gross_profit,
    CASE WHEN currency = 'USD' THEN line_income_v * 1.145::DOUBLE - line_income_v
         ELSE sales_amount * 1.145::DOUBLE - sales_amount END AS vat
FROM lf_profit
WHERE coalesce(quantity, 0.0::DOUBLE) <> 0
