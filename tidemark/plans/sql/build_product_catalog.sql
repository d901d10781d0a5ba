WITH p AS (
    SELECT *, trim(sku_title) AS title, CASE
               WHEN report_date ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'
                   THEN CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE)
               WHEN report_date ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'
                   THEN CAST(try_strptime(report_date, '%Y-%m-%d %H:%M:%S') AS DATE)
               WHEN report_date ~ '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'
                   THEN CAST(try_strptime(report_date, '%m/%d/%Y') AS DATE)
               WHEN report_date ~ '^[0-9]{8}$'
                   THEN CAST(try_strptime(report_date, '%Y%m%d') AS DATE)
           END AS parsed_date
    FROM product_metrics
    QUALIFY row_number() OVER (
        PARTITION BY report_date, line_id, creative_id, sku_id ORDER BY loaded_at DESC) = 1
),
t AS (
    SELECT sku_id, title FROM p WHERE title <> '' GROUP BY sku_id, title
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY count(*) DESC, title DESC) = 1
),
s AS (
    SELECT sku_id, min(parsed_date) FILTER (units > 0) AS first_sold, max(parsed_date) FILTER (units > 0) AS last_sold
    FROM p GROUP BY sku_id
)
SELECT s.sku_id, t.title AS sku_title, s.first_sold, s.last_sold
FROM s LEFT JOIN t ON s.sku_id IS NOT DISTINCT FROM t.sku_id
