-- Spend per platform, date and region with the region's share of the day.
WITH hist AS (
  SELECT 'fb' AS platform, date, region, CAST(cost AS DOUBLE) AS cost FROM (SELECT f.* FROM fb_ad_daily f JOIN (SELECT account_id, date, max(export_id) AS export_id FROM fb_ad_daily WHERE date IS NOT NULL GROUP BY ALL) w USING (account_id, date, export_id))
  UNION ALL SELECT 'gg', date, region, cost FROM (SELECT g.* FROM gg_ad_daily g JOIN (SELECT account_id, date, max(export_id) AS export_id FROM gg_ad_daily WHERE date IS NOT NULL GROUP BY ALL) w USING (account_id, date, export_id))),
a AS (SELECT platform, date, region, coalesce(sum(cost), 0.0) AS cost FROM hist GROUP BY ALL)
SELECT platform, date, region, cost,
       CASE WHEN sum(cost) OVER (PARTITION BY platform, date) <> 0
            THEN cost / sum(cost) OVER (PARTITION BY platform, date) * 100 END AS share_pct
FROM a
