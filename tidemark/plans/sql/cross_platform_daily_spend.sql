WITH e AS (
    SELECT * FROM engagement_metrics
    QUALIFY row_number() OVER (
        PARTITION BY report_date, line_id, creative_id, age_band, gender, device_type
        ORDER BY loaded_at DESC) = 1
),
x AS (
    SELECT * FROM enterprise_spend
    QUALIFY row_number() OVER (PARTITION BY report_date, campaign_id ORDER BY loaded_at DESC) = 1
),
u AS (
    SELECT report_date, spend AS l, CAST(NULL AS DECIMAL(18,2)) AS p, CAST(NULL AS DECIMAL(18,2)) AS x FROM e
    UNION ALL SELECT report_date, NULL, spend, NULL FROM program_spend
    UNION ALL SELECT report_date, NULL, NULL, spend FROM x
),
d AS (
    SELECT report_date,
           CAST(COALESCE(SUM(l), 0) AS DECIMAL(38,6)) AS line_spend,
           CAST(COALESCE(SUM(p), 0) AS DECIMAL(38,2)) AS program_spend,
           CAST(COALESCE(SUM(x), 0) AS DECIMAL(38,2)) AS enterprise_spend
    FROM u GROUP BY report_date
)
SELECT *, CAST(line_spend + program_spend + enterprise_spend AS DECIMAL(38,6)) AS total_spend FROM d
