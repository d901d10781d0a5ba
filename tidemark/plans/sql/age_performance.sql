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
    SELECT report_date, line_id, age_band, impressions, clicks, spend,
           CAST(NULL AS BIGINT) AS conversions, CAST(NULL AS DECIMAL(18,6)) AS revenue
    FROM e
    UNION ALL
    SELECT report_date, line_id, age_band, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS DECIMAL(18,6)),
           conversions, revenue
    FROM c
),
a AS (
    SELECT report_date, line_id, age_band, 
           CAST(COALESCE(SUM(impressions), 0) AS BIGINT) AS impressions,
           CAST(COALESCE(SUM(clicks), 0) AS BIGINT) AS clicks,
           CAST(COALESCE(SUM(spend), 0) AS DECIMAL(38,6)) AS spend,
           CAST(COALESCE(SUM(conversions), 0) AS BIGINT) AS conversions,
           CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,6)) AS revenue
    FROM f
    GROUP BY report_date, line_id, age_band
)
SELECT a.report_date, a.line_id, a.age_band, m.campaign_id, m.line_name,
       a.impressions, a.clicks, a.spend, a.conversions, a.revenue
FROM a
LEFT JOIN m ON a.report_date = m.report_date AND a.line_id = m.line_id
