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
-- One natural key per source, as JSON text, so that NULLs in it compare equal.
v AS (
    SELECT 'engagement' AS source, report_date, loaded_at, CAST(spend AS DECIMAL(38,9)) AS amount,
           to_json([CAST(line_id AS VARCHAR), CAST(creative_id AS VARCHAR), age_band, gender, device_type]) AS item
    FROM engagement_metrics
    UNION ALL
    SELECT 'conversion', report_date, loaded_at, CAST(revenue AS DECIMAL(38,9)),
           to_json([CAST(line_id AS VARCHAR), CAST(creative_id AS VARCHAR), age_band, gender, device_type])
    FROM conversion_metrics
    UNION ALL
    SELECT 'product', parsed_date, loaded_at, typed_revenue,
           to_json([report_date, CAST(line_id AS VARCHAR), CAST(creative_id AS VARCHAR), CAST(sku_id AS VARCHAR)])
    FROM p WHERE parsed_date IS NOT NULL
),
d AS (
    SELECT DISTINCT source, report_date, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS delivered_on FROM v
),
held AS (
    SELECT d.source, d.report_date, d.delivered_on, v.amount
    FROM d JOIN v ON d.source = v.source AND d.report_date IS NOT DISTINCT FROM v.report_date
                 AND CAST(v.loaded_at AT TIME ZONE 'UTC' AS DATE) <= d.delivered_on
    QUALIFY row_number() OVER (PARTITION BY d.source, d.report_date, d.delivered_on, v.item ORDER BY v.loaded_at DESC) = 1
),
t AS (
    SELECT source, report_date, delivered_on, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,9)) AS total
    FROM held GROUP BY source, report_date, delivered_on
)
SELECT source, report_date, delivered_on, CAST(delivered_on - report_date AS INTEGER) AS days_after, total,
       CAST(total - COALESCE(lag(total) OVER (PARTITION BY source, report_date ORDER BY delivered_on), 0) AS DECIMAL(38,9)) AS change
FROM t
