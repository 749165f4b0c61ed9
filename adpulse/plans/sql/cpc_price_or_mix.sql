-- Daily change in cost per click, split into dearer clicks and a dearer mix.
WITH f AS (SELECT 'fb' AS platform, account_id, date, export_id, coalesce(dmc3, 'KHÁC') AS seg, CAST(cost AS DOUBLE) AS cost, landing_page_views AS clicks FROM fb_ad_daily WHERE date IS NOT NULL
  UNION ALL SELECT 'gg', account_id, date, export_id, coalesce(dmc3, 'KHÁC') || chr(1) || coalesce(channel, 'KHÁC'), cost, clicks FROM gg_ad_daily WHERE date IS NOT NULL),
h AS (SELECT f.* FROM f JOIN (SELECT platform, account_id, date, max(export_id) AS export_id FROM f GROUP BY ALL) w USING (platform, account_id, date, export_id)),
s AS (SELECT platform, date, seg, coalesce(sum(cost), 0) AS cost, coalesce(sum(clicks), 0) AS clicks FROM h GROUP BY ALL),
d AS (SELECT platform, date, sum(clicks) AS clicks, CASE WHEN sum(clicks) = 0 THEN 0 ELSE sum(cost) / sum(clicks) / 23500 END AS cpc FROM s GROUP BY ALL),
p AS (SELECT *, lag(date) OVER w AS prev_date, lag(cpc) OVER w AS prev_cpc FROM d WINDOW w AS (PARTITION BY platform ORDER BY date)),
e AS (SELECT p.platform, p.date, sum(a.clicks / p.clicks * (a.cost / a.clicks - b.cost / b.clicks) / 23500) AS price
      FROM p JOIN s a USING (platform, date) JOIN s b ON b.platform = p.platform AND b.date = p.prev_date AND b.seg = a.seg
      WHERE a.clicks > 0 AND b.clicks > 0 GROUP BY ALL),
r AS (SELECT p.*, cpc - prev_cpc AS c, coalesce(price, 0) AS e FROM p LEFT JOIN e USING (platform, date) WHERE prev_date IS NOT NULL)
SELECT platform, date, prev_date, cpc, prev_cpc, CASE WHEN abs(c) < 1e-12 THEN 0 ELSE c END AS change,
       CASE WHEN abs(e) < 1e-12 THEN 0 ELSE e END AS price_effect, CASE WHEN abs(c - e) < 1e-12 THEN 0 ELSE c - e END AS mix_effect
FROM r
