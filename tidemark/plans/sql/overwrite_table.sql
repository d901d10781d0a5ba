WITH m AS (
    SELECT * FROM campaign_data
    QUALIFY row_number() OVER (PARTITION BY report_date, line_id ORDER BY loaded_at DESC) = 1
)
SELECT * FROM m WHERE line_status = 'active'
