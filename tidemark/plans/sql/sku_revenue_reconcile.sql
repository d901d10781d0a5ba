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
c AS (
    SELECT * FROM conversion_metrics
    QUALIFY row_number() OVER (
        PARTITION BY report_date, line_id, creative_id, age_band, gender, device_type
        ORDER BY loaded_at DESC) = 1
),
s AS (SELECT parsed_date AS report_date, line_id, CAST(COALESCE(SUM(typed_revenue), 0) AS DECIMAL(38,9)) AS sku_revenue
      FROM pc GROUP BY parsed_date, line_id),
v AS (SELECT report_date, line_id, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,9)) AS conversion_revenue
      FROM c GROUP BY report_date, line_id)
SELECT COALESCE(s.report_date, v.report_date) AS report_date, COALESCE(s.line_id, v.line_id) AS line_id,
       s.sku_revenue, v.conversion_revenue,
       CAST(s.sku_revenue - v.conversion_revenue AS DECIMAL(38,9)) AS difference,
       CASE WHEN v.line_id IS NULL THEN 'ONLY_SKU' WHEN s.line_id IS NULL THEN 'ONLY_CONVERSION'
            WHEN s.sku_revenue = v.conversion_revenue THEN 'OK' ELSE 'DIFFERENT' END AS status
FROM s FULL OUTER JOIN v ON s.report_date = v.report_date AND s.line_id = v.line_id
