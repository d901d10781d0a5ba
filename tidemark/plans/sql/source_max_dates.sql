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
SELECT 'engagement_metrics' AS source, max(report_date) AS max_date FROM engagement_metrics
UNION ALL SELECT 'conversion_metrics', max(report_date) FROM conversion_metrics
UNION ALL SELECT 'product_metrics', max(parsed_date) FROM p
UNION ALL SELECT 'campaign_data', max(report_date) FROM campaign_data
