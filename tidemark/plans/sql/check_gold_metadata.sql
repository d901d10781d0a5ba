WITH facts AS (
    SELECT report_date, line_id, age_band, gender FROM engagement_metrics
    UNION ALL SELECT report_date, line_id, age_band, gender FROM conversion_metrics
),
products AS (
    SELECT DISTINCT line_id, sku_id, CASE
               WHEN report_date ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' THEN CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE)
               WHEN report_date ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'
                   THEN CAST(try_strptime(report_date, '%Y-%m-%d %H:%M:%S') AS DATE)
               WHEN report_date ~ '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$' THEN CAST(try_strptime(report_date, '%m/%d/%Y') AS DATE)
               WHEN report_date ~ '^[0-9]{8}$' THEN CAST(try_strptime(report_date, '%Y%m%d') AS DATE)
           END AS report_date
    FROM product_metrics
),
ends AS (
    SELECT least((SELECT max(report_date) FROM engagement_metrics), (SELECT max(report_date) FROM conversion_metrics),
                 (SELECT max(report_date) FROM campaign_data)) AS delivery,
           least((SELECT max(report_date) FROM products), (SELECT max(report_date) FROM campaign_data)) AS sku
),
m AS (
    SELECT * FROM campaign_data
    QUALIFY row_number() OVER (PARTITION BY report_date, line_id ORDER BY loaded_at DESC) = 1
),
gold AS (
    SELECT 'metadata' AS table_name, report_date, line_id FROM (SELECT DISTINCT report_date, line_id FROM facts)
    UNION ALL SELECT 'line', report_date, line_id FROM (SELECT DISTINCT report_date, line_id FROM facts)
    UNION ALL SELECT 'age', report_date, line_id FROM (SELECT DISTINCT report_date, line_id, age_band FROM facts)
    UNION ALL SELECT 'gender', report_date, line_id FROM (SELECT DISTINCT report_date, line_id, gender FROM facts)
    UNION ALL SELECT 'sku', report_date, line_id FROM products
),
loaded AS (
    SELECT gold.*, m.campaign_id, m.campaign_name, m.line_name, m.line_status, m.budget, m.line_id IS NULL AS unknown
    FROM gold CROSS JOIN ends LEFT JOIN m ON gold.report_date = m.report_date AND gold.line_id = m.line_id
    WHERE gold.report_date <= CASE table_name WHEN 'sku' THEN sku ELSE delivery END
),
checks AS (
    SELECT table_name, check_name FROM (VALUES ('line'), ('age'), ('gender'), ('sku'), ('metadata')) AS t(table_name)
    CROSS JOIN (VALUES ('no_metadata_row'), ('null_campaign_id'), ('null_line_name')) AS c(check_name)
    UNION ALL SELECT 'metadata', unnest(['null_campaign_name', 'null_line_status', 'null_budget'])
),
counted AS (
    SELECT d.report_date, c.table_name, c.check_name, count(l.table_name) AS rows, count(l.table_name) FILTER (CASE c.check_name
               WHEN 'no_metadata_row' THEN unknown WHEN 'null_campaign_id' THEN campaign_id IS NULL
               WHEN 'null_line_name' THEN line_name IS NULL WHEN 'null_campaign_name' THEN campaign_name IS NULL
               WHEN 'null_line_status' THEN line_status IS NULL ELSE budget IS NULL END) AS n
    FROM (VALUES (DATE '2026-12-29'), (DATE '2026-12-30')) AS d(report_date) CROSS JOIN checks AS c
    LEFT JOIN loaded AS l ON l.report_date = d.report_date AND l.table_name = c.table_name
    GROUP BY ALL
)
SELECT *, CASE WHEN rows = 0 THEN 'NO_ROWS' WHEN n = 0 THEN 'OK' ELSE 'FAIL' END AS status FROM counted
