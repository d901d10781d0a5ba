WITH e AS (
    SELECT * FROM engagement_metrics
    QUALIFY row_number() OVER (
        PARTITION BY report_date, line_id, creative_id, age_band, gender, device_type
        ORDER BY loaded_at DESC) = 1
),
c AS (
    SELECT * FROM conversion_metrics
    QUALIFY row_number() OVER (
        PARTITION BY report_date, line_id, creative_id, age_band, gender, device_type
        ORDER BY loaded_at DESC) = 1
),
m AS (
    SELECT * FROM campaign_data
    QUALIFY row_number() OVER (PARTITION BY report_date, line_id ORDER BY loaded_at DESC) = 1
),
p AS (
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
line AS (
    SELECT DISTINCT report_date, line_id FROM (SELECT report_date, line_id FROM e UNION ALL SELECT report_date, line_id FROM c)
    WHERE report_date < (SELECT min(mx) + 1 FROM (
        SELECT max(report_date) AS mx FROM engagement_metrics
        UNION ALL SELECT max(report_date) FROM conversion_metrics
        UNION ALL SELECT max(report_date) FROM campaign_data))
),
age AS (
    SELECT DISTINCT report_date, line_id, age_band FROM (
        SELECT report_date, line_id, age_band FROM e UNION ALL SELECT report_date, line_id, age_band FROM c)
    WHERE report_date < (SELECT min(mx) + 1 FROM (
        SELECT max(report_date) AS mx FROM engagement_metrics
        UNION ALL SELECT max(report_date) FROM conversion_metrics
        UNION ALL SELECT max(report_date) FROM campaign_data))
),
gender AS (
    SELECT DISTINCT report_date, line_id, gender FROM (
        SELECT report_date, line_id, gender FROM e UNION ALL SELECT report_date, line_id, gender FROM c)
    WHERE report_date < (SELECT min(mx) + 1 FROM (
        SELECT max(report_date) AS mx FROM engagement_metrics
        UNION ALL SELECT max(report_date) FROM conversion_metrics
        UNION ALL SELECT max(report_date) FROM campaign_data))
),
sku AS (SELECT DISTINCT parsed_date AS report_date, line_id, sku_id FROM pc WHERE parsed_date < (SELECT min(mx) + 1 FROM (
        SELECT max(parsed_date) AS mx FROM p
        UNION ALL SELECT max(report_date) FROM campaign_data))),
n AS (
    SELECT 'line' AS table_name, count(*) FILTER (WHERE report_date = DATE '2026-12-30') AS rows FROM line
    UNION ALL SELECT 'age', count(*) FILTER (WHERE report_date = DATE '2026-12-30') FROM age
    UNION ALL SELECT 'gender', count(*) FILTER (WHERE report_date = DATE '2026-12-30') FROM gender
    UNION ALL SELECT 'sku', count(*) FILTER (WHERE report_date = DATE '2026-12-30') FROM sku
    UNION ALL SELECT 'metadata', count(*) FILTER (WHERE report_date = DATE '2026-12-30') FROM line
)
SELECT table_name, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN 'OK' ELSE 'MISSING' END AS status FROM n
