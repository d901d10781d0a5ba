WITH m AS (
    SELECT * FROM campaign_data
    QUALIFY row_number() OVER (PARTITION BY report_date, line_id ORDER BY loaded_at DESC) = 1
),
r AS (
    SELECT line_id, report_date, campaign_id, line_name, budget,
           row_number() OVER w = 1
           OR campaign_id IS DISTINCT FROM lag(campaign_id) OVER w
           OR line_name IS DISTINCT FROM lag(line_name) OVER w
           OR budget IS DISTINCT FROM lag(budget) OVER w AS starts
    FROM m
    WINDOW w AS (PARTITION BY line_id ORDER BY report_date)
)
SELECT line_id, report_date AS valid_from,
       lead(report_date) OVER (PARTITION BY line_id ORDER BY report_date) AS valid_to,
       campaign_id, line_name, budget,
       lead(report_date) OVER (PARTITION BY line_id ORDER BY report_date) IS NULL AS is_current
FROM r WHERE starts
