-- Weekly cost and cost per click per category with the change against the
-- previous week present.
WITH h AS (
  SELECT 'fb' AS platform, date, dmc3, CAST(cost AS DOUBLE) AS cost, landing_page_views AS den FROM (SELECT f.* FROM fb_ad_daily f JOIN (SELECT account_id, date, max(export_id) AS export_id FROM fb_ad_daily WHERE date IS NOT NULL GROUP BY ALL) w USING (account_id, date, export_id))
  UNION ALL SELECT 'gg', date, dmc3, cost, clicks FROM (SELECT g.* FROM gg_ad_daily g JOIN (SELECT account_id, date, max(export_id) AS export_id FROM gg_ad_daily WHERE date IS NOT NULL GROUP BY ALL) w USING (account_id, date, export_id))),
w AS (SELECT platform, CAST(date_trunc('week', date) AS DATE) AS week, coalesce(dmc3, 'KHÁC') AS dmc3,
             coalesce(sum(cost), 0.0) AS cost, CAST(coalesce(sum(den), 0) AS BIGINT) AS clicks
      FROM h GROUP BY ALL),
p AS (SELECT *, coalesce(lag(cost) OVER (PARTITION BY platform, dmc3 ORDER BY week), cost) AS prev FROM w)
SELECT platform, week, dmc3, cost, clicks,
       CASE WHEN clicks = 0 THEN 0.0 ELSE cost / clicks / 23500 END AS cpc,
       CASE WHEN prev <> 0 THEN (cost / prev - 1) * 100 WHEN cost = 0 THEN 0.0 ELSE 100.0 END AS cost_pct
FROM p
