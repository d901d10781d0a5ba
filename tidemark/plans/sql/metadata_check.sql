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
f AS (
    SELECT report_date, line_id, impressions, clicks, spend,
           CAST(NULL AS BIGINT) AS conversions, CAST(NULL AS DECIMAL(18,6)) AS revenue
    FROM e
    UNION ALL
    SELECT report_date, line_id, NULL, NULL, NULL, conversions, revenue FROM c
),
a AS (
    SELECT report_date, line_id,
           CAST(COALESCE(SUM(impressions), 0) AS BIGINT) AS impressions,
           CAST(COALESCE(SUM(clicks), 0) AS BIGINT) AS clicks,
           CAST(COALESCE(SUM(spend), 0) AS DECIMAL(38,6)) AS spend,
           CAST(COALESCE(SUM(conversions), 0) AS BIGINT) AS conversions,
           CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,6)) AS revenue
    FROM f GROUP BY report_date, line_id
),
lp AS (
    SELECT a.report_date, a.line_id, m.campaign_id, m.line_name,
           a.impressions, a.clicks, a.spend, a.conversions, a.revenue
    FROM a LEFT JOIN m ON a.report_date = m.report_date AND a.line_id = m.line_id
),
d AS (SELECT * FROM lp WHERE report_date = DATE '2026-12-29' AND report_date < (SELECT min(mx) + 1 FROM (
        SELECT max(report_date) AS mx FROM engagement_metrics
        UNION ALL SELECT max(report_date) FROM conversion_metrics
        UNION ALL SELECT max(report_date) FROM campaign_data))),
k AS (SELECT DISTINCT report_date, line_id FROM campaign_data WHERE report_date = DATE '2026-12-29'),
n AS (
    SELECT 'lines_without_metadata' AS check_name,
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.report_date = d.report_date AND k.line_id = d.line_id)) AS n
    FROM d
    UNION ALL SELECT 'null_campaign_id', count(*) FILTER (WHERE campaign_id IS NULL) FROM d
    UNION ALL SELECT 'null_line_name', count(*) FILTER (WHERE line_name IS NULL) FROM d
)
SELECT check_name, CAST(n AS BIGINT) AS n, CASE WHEN n = 0 THEN 'OK' ELSE 'FAIL' END AS status FROM n
