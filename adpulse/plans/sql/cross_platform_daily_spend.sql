-- Social plus search spend per date and category, with the day's share.
WITH f AS (SELECT date, coalesce(dmc3, 'KHÁC') AS dmc3, coalesce(sum(CAST(cost AS DOUBLE)), 0.0) AS fb_cost
           FROM (SELECT f.* FROM fb_ad_daily f JOIN (SELECT account_id, date, max(export_id) AS export_id FROM fb_ad_daily WHERE date IS NOT NULL GROUP BY ALL) w USING (account_id, date, export_id)) GROUP BY ALL),
g AS (SELECT date, coalesce(dmc3, 'KHÁC') AS dmc3, coalesce(sum(cost), 0.0) AS gg_cost
      FROM (SELECT g.* FROM gg_ad_daily g JOIN (SELECT account_id, date, max(export_id) AS export_id FROM gg_ad_daily WHERE date IS NOT NULL GROUP BY ALL) w USING (account_id, date, export_id)) GROUP BY ALL),
b AS (SELECT coalesce(f.date, g.date) AS date, coalesce(f.dmc3, g.dmc3) AS dmc3,
             coalesce(fb_cost, 0.0) AS fb_cost, coalesce(gg_cost, 0.0) AS gg_cost
      FROM f FULL JOIN g ON f.date = g.date AND f.dmc3 = g.dmc3)
SELECT date, dmc3, fb_cost, gg_cost, fb_cost + gg_cost AS total_cost,
       CASE WHEN sum(fb_cost + gg_cost) OVER (PARTITION BY date) <> 0
            THEN (fb_cost + gg_cost) / sum(fb_cost + gg_cost) OVER (PARTITION BY date) * 100 END AS share_pct
FROM b
