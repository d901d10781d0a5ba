WITH early_e AS (
    SELECT * FROM engagement_metrics WHERE loaded_at < TIMESTAMPTZ '2026-10-15 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY report_date, line_id, creative_id, age_band, gender, device_type ORDER BY loaded_at DESC) = 1
),
early_c AS (
    SELECT * FROM conversion_metrics WHERE loaded_at < TIMESTAMPTZ '2026-10-15 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY report_date, line_id, creative_id, age_band, gender, device_type ORDER BY loaded_at DESC) = 1
),
early_m AS (
    SELECT * FROM campaign_data WHERE loaded_at < TIMESTAMPTZ '2026-10-15 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY report_date, line_id ORDER BY loaded_at DESC) = 1
),
ef AS (
    SELECT report_date, line_id, impressions, clicks, spend, CAST(NULL AS BIGINT) AS conversions, CAST(NULL AS DECIMAL(18,6)) AS revenue FROM early_e
    UNION ALL SELECT report_date, line_id, NULL, NULL, NULL, conversions, revenue FROM early_c
),
ea AS (
    SELECT report_date, line_id,
           CAST(COALESCE(SUM(impressions), 0) AS BIGINT) AS impressions, CAST(COALESCE(SUM(clicks), 0) AS BIGINT) AS clicks,
           CAST(COALESCE(SUM(spend), 0) AS DECIMAL(38,6)) AS spend, CAST(COALESCE(SUM(conversions), 0) AS BIGINT) AS conversions,
           CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,6)) AS revenue
    FROM ef WHERE report_date <= DATE '2026-10-10' GROUP BY report_date, line_id
),
built AS (
    SELECT ea.report_date, ea.line_id, early_m.campaign_id, early_m.line_name,
           ea.impressions, ea.clicks, ea.spend, ea.conversions, ea.revenue
    FROM ea LEFT JOIN early_m ON ea.report_date = early_m.report_date AND ea.line_id = early_m.line_id
),
e AS (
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
fresh AS (SELECT * FROM lp WHERE report_date > DATE '2026-09-30' AND report_date < DATE '2026-10-11')
SELECT * FROM fresh
UNION ALL
SELECT * FROM built b
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.report_date = b.report_date AND f.line_id = b.line_id)
