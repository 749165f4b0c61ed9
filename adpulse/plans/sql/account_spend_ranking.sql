-- Accounts ranked by monthly spend per platform, with their share of the month.
WITH hist AS (
  SELECT 'fb' AS platform, f.account_id, f.date, CAST(f.cost AS DOUBLE) AS cost FROM fb_ad_daily f
  JOIN (SELECT account_id, date, max(export_id) AS export_id FROM fb_ad_daily
        WHERE date IS NOT NULL GROUP BY ALL) w USING (account_id, date, export_id)
  UNION ALL
  SELECT 'gg', g.account_id, g.date, g.cost FROM gg_ad_daily g
  JOIN (SELECT account_id, date, max(export_id) AS export_id FROM gg_ad_daily
        WHERE date IS NOT NULL GROUP BY ALL) w USING (account_id, date, export_id)),
m AS (SELECT platform, CAST(date_trunc('month', date) AS DATE) AS month, account_id,
             coalesce(sum(cost), 0.0) AS cost FROM hist GROUP BY ALL)
SELECT platform, month, account_id, cost,
       CAST(rank() OVER (PARTITION BY platform, month ORDER BY cost DESC) AS INTEGER) AS rank,
       CASE WHEN sum(cost) OVER (PARTITION BY platform, month) <> 0
            THEN cost / sum(cost) OVER (PARTITION BY platform, month) * 100 END AS share_pct
FROM m
