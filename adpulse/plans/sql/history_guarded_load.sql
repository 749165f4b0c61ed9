-- Deliveries judged one after another: those that shrink the kept cost by over a tenth are held.
WITH RECURSIVE f AS (SELECT 'fb' AS platform, account_id, date, export_id, CAST(cost AS DOUBLE) AS cost FROM fb_ad_daily WHERE date IS NOT NULL
  UNION ALL SELECT 'gg', account_id, date, export_id, cost FROM gg_ad_daily WHERE date IS NOT NULL),
g AS (SELECT platform, account_id, date, export_id, count(*) AS rows, coalesce(sum(cost), 0) AS cost FROM f GROUP BY ALL),
d AS (SELECT *, row_number() OVER (PARTITION BY platform, account_id, date ORDER BY export_id) AS n FROM g),
j AS (SELECT d.*, CAST(NULL AS DOUBLE) AS kept_cost, true AS accepted, cost AS kept FROM d WHERE n = 1
  UNION ALL SELECT d.*, j.kept, NOT d.cost < 0.9 * j.kept, CASE WHEN d.cost < 0.9 * j.kept THEN j.kept ELSE d.cost END
  FROM j JOIN d ON d.platform = j.platform AND d.account_id = j.account_id AND d.date = j.date AND d.n = j.n + 1)
SELECT platform, account_id, date, export_id, rows, cost, kept_cost, accepted,
       export_id = max(export_id) FILTER (WHERE accepted) OVER (PARTITION BY platform, account_id, date) AS in_history
FROM j
