-- Calendar dates without history rows between the first and last history date.
WITH d AS (
  SELECT DISTINCT 'fb' AS platform, date FROM (SELECT f.* FROM fb_ad_daily f JOIN (SELECT account_id, date, max(export_id) AS export_id FROM fb_ad_daily WHERE date IS NOT NULL GROUP BY ALL) w USING (account_id, date, export_id))
  UNION SELECT DISTINCT 'gg', date FROM (SELECT g.* FROM gg_ad_daily g JOIN (SELECT account_id, date, max(export_id) AS export_id FROM gg_ad_daily WHERE date IS NOT NULL GROUP BY ALL) w USING (account_id, date, export_id))),
n AS (SELECT platform, date AS prev_present,
             lead(date) OVER (PARTITION BY platform ORDER BY date) AS next_present FROM d)
SELECT platform, CAST(unnest(generate_series(prev_present + 1, next_present - 1, INTERVAL 1 DAY)) AS DATE) AS date,
       prev_present, next_present
FROM n WHERE next_present - prev_present > 1
