-- Rows refused by ingest (no spend date) from both exports.
SELECT 'fb' AS platform, export_id, account_id, campaign_name, CAST(cost AS DOUBLE) AS cost,
       dmc3, 'null_date' AS reason
FROM fb_ad_daily WHERE date IS NULL
UNION ALL
SELECT 'gg', export_id, account_id, campaign_name, cost, dmc3, 'null_date'
FROM gg_ad_daily WHERE date IS NULL
