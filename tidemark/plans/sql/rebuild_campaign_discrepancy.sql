WITH m AS (
    SELECT * FROM campaign_data
    QUALIFY row_number() OVER (PARTITION BY report_date, line_id ORDER BY loaded_at DESC) = 1
),
v AS (
    SELECT line_id, 'campaign_id' AS attribute, CAST(campaign_id AS VARCHAR) AS value FROM m
    UNION ALL
    SELECT line_id, 'line_name', line_name FROM m
)
SELECT line_id, attribute, CAST(count(DISTINCT value) AS BIGINT) AS n_values
FROM v WHERE value IS NOT NULL
GROUP BY line_id, attribute
HAVING count(DISTINCT value) > 1
