-- Monthly spend per platform and category with the change against the month before.
WITH hist AS (
  SELECT 'fb' AS platform, f.date, f.dmc3, CAST(f.cost AS DOUBLE) AS cost FROM fb_ad_daily f
  JOIN (SELECT account_id, date, max(export_id) AS export_id FROM fb_ad_daily
        WHERE date IS NOT NULL GROUP BY ALL) w USING (account_id, date, export_id)
  UNION ALL
  SELECT 'gg', g.date, g.dmc3, g.cost FROM gg_ad_daily g
  JOIN (SELECT account_id, date, max(export_id) AS export_id FROM gg_ad_daily
        WHERE date IS NOT NULL GROUP BY ALL) w USING (account_id, date, export_id)),
m AS (SELECT platform, CAST(date_trunc('month', date) AS DATE) AS month,
             coalesce(dmc3, 'KHÁC') AS dmc3, coalesce(sum(cost), 0.0) AS cost
      FROM hist GROUP BY ALL)
SELECT c.platform, c.month, c.dmc3, c.cost, p.cost AS prev_cost,
       CASE WHEN p.cost <> 0 THEN (c.cost / p.cost - 1) * 100 END AS mom_pct
FROM m c LEFT JOIN m p
  ON p.platform = c.platform AND p.dmc3 = c.dmc3
 AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
