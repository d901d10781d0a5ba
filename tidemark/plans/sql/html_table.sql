WITH m AS (
    SELECT * FROM campaign_data
    QUALIFY row_number() OVER (PARTITION BY report_date, line_id ORDER BY loaded_at DESC) = 1
),
s AS (SELECT line_id, campaign_id, line_name, budget FROM m WHERE report_date = DATE '2026-12-31'),
esc AS (
    SELECT line_id,
           '<tr>' || '<td>' || replace(replace(replace(CAST(line_id AS VARCHAR), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</td>'
           || '<td>' || COALESCE(replace(replace(replace(CAST(campaign_id AS VARCHAR), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '') || '</td>'
           || '<td>' || COALESCE(replace(replace(replace(line_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '') || '</td>'
           || '<td>' || COALESCE(CAST(budget AS VARCHAR), '') || '</td>' || '</tr>' AS html
    FROM s
)
SELECT 0 AS row_no, '<tr><th>line_id</th><th>campaign_id</th><th>line_name</th><th>budget</th></tr>' AS html
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY line_id) AS INTEGER), html FROM esc
