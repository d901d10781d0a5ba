WITH m AS (
    SELECT * FROM campaign_data
    QUALIFY row_number() OVER (PARTITION BY report_date, line_id ORDER BY loaded_at DESC) = 1
),
k AS (
    SELECT report_date, line_id FROM engagement_metrics
    UNION
    SELECT report_date, line_id FROM conversion_metrics
)
SELECT k.report_date, k.line_id, m.campaign_id, m.campaign_name, m.line_name, m.line_status, m.budget
FROM k
LEFT JOIN m ON k.report_date = m.report_date AND k.line_id = m.line_id
