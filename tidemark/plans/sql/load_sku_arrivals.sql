WITH p AS (
    SELECT *,
           CASE
               WHEN report_date ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'
                   THEN CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE)
               WHEN report_date ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'
                   THEN CAST(try_strptime(report_date, '%Y-%m-%d %H:%M:%S') AS DATE)
               WHEN report_date ~ '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'
                   THEN CAST(try_strptime(report_date, '%m/%d/%Y') AS DATE)
               WHEN report_date ~ '^[0-9]{8}$'
                   THEN CAST(try_strptime(report_date, '%Y%m%d') AS DATE)
           END AS parsed_date,
           CAST(round_even(TRY_CAST(trim(revenue) AS DECIMAL(38,19)), 9) AS DECIMAL(38,9)) AS typed_revenue
    FROM product_metrics
),
pc AS (
    SELECT * FROM p
    WHERE parsed_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY report_date, line_id, creative_id, sku_id ORDER BY loaded_at DESC) = 1
),
m AS (
    SELECT * FROM campaign_data
    QUALIFY row_number() OVER (PARTITION BY report_date, line_id ORDER BY loaded_at DESC) = 1
),
a AS (
    SELECT parsed_date AS report_date, line_id, sku_id,
           CAST(COALESCE(SUM(units), 0) AS BIGINT) AS units,
           CAST(COALESCE(SUM(typed_revenue), 0) AS DECIMAL(38,9)) AS revenue,
           max(CASE WHEN loaded_at < TIMESTAMPTZ '2026-10-01 00:00:00+00' THEN 1
                    WHEN loaded_at < TIMESTAMPTZ '2026-12-01 00:00:00+00' THEN 2 ELSE 3 END) AS last_run
    FROM pc
    GROUP BY parsed_date, line_id, sku_id
)
SELECT a.report_date, a.line_id, a.sku_id, m.campaign_id, m.line_name, a.units, a.revenue, a.last_run
FROM a
LEFT JOIN m ON a.report_date = m.report_date AND a.line_id = m.line_id
