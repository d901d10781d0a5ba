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
f AS (
    SELECT report_date, age_band, gender, device_type, impressions, clicks, spend,
           CAST(NULL AS BIGINT) AS conversions, CAST(NULL AS DECIMAL(18,6)) AS revenue
    FROM e
    UNION ALL
    SELECT report_date, age_band, gender, device_type, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS DECIMAL(18,6)),
           conversions, revenue
    FROM c
)
SELECT fiscal_year, fiscal_month,
       concat_ws(',', CASE WHEN GROUPING(age) = 0 THEN 'age_band' END,
                      CASE WHEN GROUPING(sex) = 0 THEN 'gender' END,
                      CASE WHEN GROUPING(device) = 0 THEN 'device_type' END) AS grouped_by,
       age AS age_band, sex AS gender, device AS device_type,
       CAST(COALESCE(SUM(impressions), 0) AS BIGINT) AS impressions,
       CAST(COALESCE(SUM(clicks), 0) AS BIGINT) AS clicks,
       CAST(COALESCE(SUM(spend), 0) AS DECIMAL(38,6)) AS spend,
       CAST(COALESCE(SUM(conversions), 0) AS BIGINT) AS conversions,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,6)) AS revenue
FROM (SELECT *, lower(trim(age_band)) AS age, lower(trim(gender)) AS sex, lower(trim(device_type)) AS device FROM f)
LEFT JOIN fiscal_calendar ON report_date = calendar_date
GROUP BY fiscal_year, fiscal_month, CUBE (age, sex, device)
