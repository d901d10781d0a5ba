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
)
SELECT 'report_date' AS column_name, report_date AS value, CAST(count(*) AS BIGINT) AS n
FROM p WHERE report_date IS NOT NULL AND parsed_date IS NULL GROUP BY report_date
UNION ALL
SELECT 'revenue', revenue, CAST(count(*) AS BIGINT)
FROM p WHERE revenue IS NOT NULL AND typed_revenue IS NULL GROUP BY revenue
