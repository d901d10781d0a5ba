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
gold AS (
    SELECT 'metadata' AS job, 'overwrite' AS write_mode, report_date FROM (SELECT DISTINCT report_date, line_id FROM facts)
    UNION ALL SELECT 'line', 'append', report_date FROM (SELECT DISTINCT report_date, line_id FROM facts)
    UNION ALL SELECT 'age', 'overwrite', report_date FROM (SELECT DISTINCT report_date, line_id, age_band FROM facts)
    UNION ALL SELECT 'gender', 'overwrite', report_date FROM (SELECT DISTINCT report_date, line_id, gender FROM facts)
    UNION ALL SELECT 'sku', 'append', report_date FROM products
)
SELECT job, write_mode, count(*) FILTER (write_mode = 'append' OR report_date >= DATE '2026-12-01') AS staged_rows,
       count(*) AS gold_rows, min(report_date) AS gold_from, max(report_date) AS gold_to
FROM gold, ends
WHERE report_date <= CASE job WHEN 'sku' THEN sku ELSE delivery END
GROUP BY job, write_mode
