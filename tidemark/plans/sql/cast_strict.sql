SELECT report_date, line_id, creative_id, CAST(impressions AS INTEGER) AS impressions,
       clicks, CAST(spend AS DOUBLE) AS spend, device_type
FROM engagement_metrics
