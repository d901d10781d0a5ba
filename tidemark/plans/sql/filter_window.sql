SELECT * FROM engagement_metrics
WHERE report_date > DATE '2026-12-20' AND report_date < DATE '2026-12-30'
