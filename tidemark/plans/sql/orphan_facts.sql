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
known AS (SELECT DISTINCT line_id FROM campaign_data),
d AS (
    SELECT line_id, report_date FROM engagement_metrics UNION ALL SELECT line_id, report_date FROM conversion_metrics
),
dd AS (
    SELECT line_id, min(report_date) AS first_date, max(report_date) AS last_date,
           CAST(count(DISTINCT report_date) AS BIGINT) AS n_dates
    FROM d WHERE line_id NOT IN (SELECT line_id FROM known) GROUP BY line_id
),
s AS (SELECT line_id, SUM(spend) AS spend FROM e GROUP BY line_id),
r AS (SELECT line_id, SUM(revenue) AS revenue FROM c GROUP BY line_id)
SELECT dd.line_id, dd.first_date, dd.last_date, dd.n_dates,
       CAST(COALESCE(s.spend, 0) AS DECIMAL(38,6)) AS spend,
       CAST(COALESCE(r.revenue, 0) AS DECIMAL(38,6)) AS revenue
FROM dd LEFT JOIN s ON dd.line_id = s.line_id LEFT JOIN r ON dd.line_id = r.line_id
