SELECT CAST((SELECT min(mx) + 1 FROM (
        SELECT max(report_date) AS mx FROM engagement_metrics
        UNION ALL SELECT max(report_date) FROM conversion_metrics
        UNION ALL SELECT max(report_date) FROM campaign_data)) AS DATE) AS end_date
