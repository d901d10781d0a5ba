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
lines AS (SELECT report_date, line_id FROM e UNION ALL SELECT report_date, line_id FROM c),
hist AS (
    SELECT line_id, report_date,
           row_number() OVER w = 1
           OR campaign_id IS DISTINCT FROM lag(campaign_id) OVER w
           OR line_name IS DISTINCT FROM lag(line_name) OVER w
           OR budget IS DISTINCT FROM lag(budget) OVER w AS starts
    FROM m WINDOW w AS (PARTITION BY line_id ORDER BY report_date)
),
v AS (
    SELECT line_id, 'campaign_id' AS attribute, CAST(campaign_id AS VARCHAR) AS value FROM m
    UNION ALL SELECT line_id, 'line_name', line_name FROM m
),
disc AS (
    SELECT line_id, attribute FROM v WHERE value IS NOT NULL GROUP BY line_id, attribute HAVING count(DISTINCT value) > 1
),
n AS (
    SELECT 1 AS ord, 'metadata' AS job, CAST((SELECT min(mx) + 1 FROM (
        SELECT max(report_date) AS mx FROM engagement_metrics
        UNION ALL SELECT max(report_date) FROM conversion_metrics
        UNION ALL SELECT max(report_date) FROM campaign_data)) AS DATE) AS end_date,
           (SELECT count(*) FROM (SELECT DISTINCT report_date, line_id FROM lines WHERE report_date < (SELECT min(mx) + 1 FROM (
        SELECT max(report_date) AS mx FROM engagement_metrics
        UNION ALL SELECT max(report_date) FROM conversion_metrics
        UNION ALL SELECT max(report_date) FROM campaign_data)))) AS rows
    UNION ALL SELECT 2, 'line', CAST((SELECT min(mx) + 1 FROM (
        SELECT max(report_date) AS mx FROM engagement_metrics
        UNION ALL SELECT max(report_date) FROM conversion_metrics
        UNION ALL SELECT max(report_date) FROM campaign_data)) AS DATE),
           (SELECT count(*) FROM (SELECT DISTINCT report_date, line_id FROM lines WHERE report_date < (SELECT min(mx) + 1 FROM (
        SELECT max(report_date) AS mx FROM engagement_metrics
        UNION ALL SELECT max(report_date) FROM conversion_metrics
        UNION ALL SELECT max(report_date) FROM campaign_data))))
    UNION ALL SELECT 3, 'age', CAST((SELECT min(mx) + 1 FROM (
        SELECT max(report_date) AS mx FROM engagement_metrics
        UNION ALL SELECT max(report_date) FROM conversion_metrics
        UNION ALL SELECT max(report_date) FROM campaign_data)) AS DATE),
           (SELECT count(*) FROM (SELECT DISTINCT report_date, line_id, age_band FROM (
                SELECT report_date, line_id, age_band FROM e UNION ALL SELECT report_date, line_id, age_band FROM c)
            WHERE report_date < (SELECT min(mx) + 1 FROM (
        SELECT max(report_date) AS mx FROM engagement_metrics
        UNION ALL SELECT max(report_date) FROM conversion_metrics
        UNION ALL SELECT max(report_date) FROM campaign_data))))
    UNION ALL SELECT 4, 'gender', CAST((SELECT min(mx) + 1 FROM (
        SELECT max(report_date) AS mx FROM engagement_metrics
        UNION ALL SELECT max(report_date) FROM conversion_metrics
        UNION ALL SELECT max(report_date) FROM campaign_data)) AS DATE),
           (SELECT count(*) FROM (SELECT DISTINCT report_date, line_id, gender FROM (
                SELECT report_date, line_id, gender FROM e UNION ALL SELECT report_date, line_id, gender FROM c)
            WHERE report_date < (SELECT min(mx) + 1 FROM (
        SELECT max(report_date) AS mx FROM engagement_metrics
        UNION ALL SELECT max(report_date) FROM conversion_metrics
        UNION ALL SELECT max(report_date) FROM campaign_data))))
    UNION ALL SELECT 5, 'sku', CAST((SELECT min(mx) + 1 FROM (
        SELECT max(parsed_date) AS mx FROM p
        UNION ALL SELECT max(report_date) FROM campaign_data)) AS DATE),
           (SELECT count(*) FROM (SELECT DISTINCT parsed_date, line_id, sku_id FROM pc WHERE parsed_date < (SELECT min(mx) + 1 FROM (
        SELECT max(parsed_date) AS mx FROM p
        UNION ALL SELECT max(report_date) FROM campaign_data))))
    UNION ALL SELECT 6, 'history', NULL, (SELECT count(*) FROM hist WHERE starts)
    UNION ALL SELECT 7, 'discrepancy', NULL, (SELECT count(*) FROM disc)
)
SELECT job, 'loaded' AS status, CAST(NULL AS DATE) AS start_date, end_date, CAST(rows AS BIGINT) AS rows FROM n
