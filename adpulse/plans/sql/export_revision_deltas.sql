-- First versus final delivered spend of every account-day, both platforms.
WITH rows_ AS (
  SELECT 'fb' AS platform, account_id, date, export_id, CAST(cost AS DOUBLE) AS cost FROM fb_ad_daily WHERE date IS NOT NULL
  UNION ALL
  SELECT 'gg', account_id, date, export_id, cost FROM gg_ad_daily WHERE date IS NOT NULL),
per AS (SELECT platform, account_id, date, export_id, coalesce(sum(cost), 0.0) AS cost
        FROM rows_ GROUP BY ALL),
span AS (SELECT platform, account_id, date, count(*) AS deliveries,
                min(export_id) AS first_export_id, max(export_id) AS final_export_id
         FROM per GROUP BY ALL)
SELECT s.platform, s.account_id, s.date, s.deliveries, s.first_export_id, s.final_export_id,
       f.cost AS first_cost, l.cost AS final_cost, l.cost - f.cost AS delta,
       CASE WHEN f.cost <> 0 THEN (l.cost - f.cost) / f.cost * 100 END AS delta_pct
FROM span s
JOIN per f ON f.platform = s.platform AND f.account_id = s.account_id AND f.date = s.date AND f.export_id = s.first_export_id
JOIN per l ON l.platform = s.platform AND l.account_id = s.account_id AND l.date = s.date AND l.export_id = s.final_export_id
