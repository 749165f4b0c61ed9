-- Dates re-delivered later than two days after the spend date, and whether
-- that delivery is the one history keeps.
WITH r AS (
  SELECT 'fb' AS platform, export_id, account_id, date, exported_at FROM fb_ad_daily WHERE date IS NOT NULL
  UNION ALL
  SELECT 'gg', export_id, account_id, date, exported_at FROM gg_ad_daily WHERE date IS NOT NULL),
per AS (SELECT platform, export_id, account_id, date,
               max(CAST(exported_at AS DATE) - date) AS lag_days, count(*) AS rows
        FROM r GROUP BY ALL),
w AS (SELECT platform, account_id, date, max(export_id) AS kept_id FROM per GROUP BY ALL)
SELECT p.platform, p.export_id, p.account_id, p.date, CAST(p.lag_days AS INTEGER) AS lag_days,
       p.rows, p.export_id = w.kept_id AS replaced
FROM per p JOIN w USING (platform, account_id, date)
WHERE p.lag_days > 2
