WITH e AS (
    SELECT * FROM engagement_metrics
    QUALIFY row_number() OVER (
        PARTITION BY report_date, line_id, creative_id, age_band, gender, device_type
        ORDER BY loaded_at DESC) = 1
),
m AS (
    SELECT * FROM campaign_data
    QUALIFY row_number() OVER (PARTITION BY report_date, line_id ORDER BY loaded_at DESC) = 1
),
ds AS (
    SELECT report_date, line_id, CAST(COALESCE(SUM(spend), 0) AS DECIMAL(38,6)) AS spend
    FROM e GROUP BY report_date, line_id
),
cs AS (
    SELECT *, CAST(SUM(spend) OVER (PARTITION BY line_id ORDER BY report_date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS cum_spend
    FROM ds
),
o AS (
    SELECT cs.report_date, cs.line_id, cs.cum_spend, m.budget
    FROM cs JOIN m ON cs.report_date = m.report_date AND cs.line_id = m.line_id
    WHERE cs.cum_spend > m.budget
)
SELECT line_id, arg_min(report_date, report_date) AS first_over_date,
       arg_min(cum_spend, report_date) AS cum_spend, arg_min(budget, report_date) AS budget,
       CAST(count(*) AS BIGINT) AS days_over
FROM o GROUP BY line_id
