WITH p AS (
    SELECT *, CASE
               WHEN report_date ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'
                   THEN CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE)
               WHEN report_date ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'
                   THEN CAST(try_strptime(report_date, '%Y-%m-%d %H:%M:%S') AS DATE)
               WHEN report_date ~ '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'
                   THEN CAST(try_strptime(report_date, '%m/%d/%Y') AS DATE)
               WHEN report_date ~ '^[0-9]{8}$'
                   THEN CAST(try_strptime(report_date, '%Y%m%d') AS DATE)
           END AS parsed_date, CAST(round_even(TRY_CAST(trim(revenue) AS DECIMAL(38,19)), 9) AS DECIMAL(38,9)) AS typed_revenue
    FROM product_metrics
),
pc AS (
    SELECT * FROM p
    WHERE parsed_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY report_date, line_id, creative_id, sku_id ORDER BY loaded_at DESC) = 1
),
j AS (
    SELECT f.fiscal_year, f.fiscal_month, pc.* FROM pc LEFT JOIN fiscal_calendar f ON pc.parsed_date = f.calendar_date
),
t AS (
    SELECT fiscal_year, fiscal_month, sku_id, CAST(SUM(units) AS BIGINT) AS units,
           CAST(COALESCE(SUM(typed_revenue), 0) AS DECIMAL(38,9)) AS revenue,
           CAST(count(DISTINCT line_id) AS BIGINT) AS n_lines
    FROM j GROUP BY fiscal_year, fiscal_month, sku_id
),
n AS (
    SELECT fiscal_year, fiscal_month, sku_id, sku_title, count(*) AS c
    FROM j WHERE sku_title IS NOT NULL GROUP BY fiscal_year, fiscal_month, sku_id, sku_title
),
b AS (
    SELECT fiscal_year, fiscal_month, sku_id, sku_title FROM n
    QUALIFY row_number() OVER (PARTITION BY fiscal_year, fiscal_month, sku_id ORDER BY c DESC, sku_title ASC) = 1
)
SELECT t.fiscal_year, t.fiscal_month, t.sku_id, b.sku_title, t.units, t.revenue, t.n_lines
FROM t LEFT JOIN b ON t.fiscal_year IS NOT DISTINCT FROM b.fiscal_year
                  AND t.fiscal_month IS NOT DISTINCT FROM b.fiscal_month AND t.sku_id = b.sku_id
