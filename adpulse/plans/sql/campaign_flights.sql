-- Unbroken runs of spending days per campaign: a run starts where the day before is not live.
WITH fb AS (SELECT f.* FROM fb_ad_daily f JOIN (SELECT account_id, date, max(export_id) AS export_id FROM fb_ad_daily WHERE date IS NOT NULL GROUP BY ALL) w USING (account_id, date, export_id)),
gg AS (SELECT f.* FROM gg_ad_daily f JOIN (SELECT account_id, date, max(export_id) AS export_id FROM gg_ad_daily WHERE date IS NOT NULL GROUP BY ALL) w USING (account_id, date, export_id)),
live AS (
  SELECT platform, account_id, campaign_name, date, sum(cost) AS cost
  FROM (SELECT 'fb' AS platform, account_id, campaign_name, date, CAST(cost AS DOUBLE) AS cost FROM fb
        UNION ALL SELECT 'gg', account_id, campaign_name, date, cost FROM gg)
  WHERE campaign_name IS NOT NULL GROUP BY ALL HAVING sum(cost) > 0),
starts AS (SELECT *, CASE WHEN lag(date) OVER w = date - 1 THEN 0 ELSE 1 END AS first FROM live
           WINDOW w AS (PARTITION BY platform, account_id, campaign_name ORDER BY date)),
numbered AS (SELECT *, sum(first) OVER (PARTITION BY platform, account_id, campaign_name ORDER BY date) AS flight_no FROM starts),
flights AS (SELECT platform, account_id, campaign_name, CAST(flight_no AS INT) AS flight_no, min(date) AS start_date,
                   max(date) AS end_date, CAST(count(*) AS INT) AS days, sum(cost) AS cost FROM numbered GROUP BY ALL)
SELECT *, CAST(start_date - lag(end_date) OVER (PARTITION BY platform, account_id, campaign_name ORDER BY flight_no) - 1 AS INT)
          AS pause_days
FROM flights
