-- Latest date against the one before, scaled to what late exports usually add.
WITH f AS (SELECT 'fb' AS platform, account_id, date, export_id, exported_at, dmc3, CAST(cost AS DOUBLE) AS cost FROM fb_ad_daily WHERE date IS NOT NULL
  UNION ALL SELECT 'gg', account_id, date, export_id, exported_at, dmc3, cost FROM gg_ad_daily WHERE date IS NOT NULL),
d AS (SELECT platform, account_id, date, export_id, coalesce(sum(cost), 0) AS cost, date_diff('day', date, CAST(max(exported_at) AS DATE)) AS lag FROM f GROUP BY platform, account_id, date, export_id),
k AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY platform, account_id, date ORDER BY export_id DESC) = 1),
s AS (SELECT d.platform, d.lag, sum(d.cost) / nullif(sum(k.cost), 0) AS share FROM d JOIN k USING (platform, account_id, date) WHERE d.lag < 3 AND k.lag >= 3 GROUP BY ALL),
t AS (SELECT platform, date, lag(date) OVER w AS prev_date FROM (SELECT DISTINCT platform, date FROM f) WINDOW w AS (PARTITION BY platform ORDER BY date) QUALIFY row_number() OVER (PARTITION BY platform ORDER BY date DESC) = 1),
r AS (SELECT f.platform, f.date, coalesce(f.dmc3, 'KHÁC') AS dmc3, coalesce(f.cost, 0) AS cost, coalesce(f.cost, 0) / coalesce(nullif(s.share, 0), 1) AS expected
      FROM f JOIN k USING (platform, account_id, date, export_id) LEFT JOIN s ON s.platform = k.platform AND s.lag = k.lag),
a AS (SELECT t.platform, t.date, t.prev_date, r.dmc3, r.date AS spent, r.cost, r.expected FROM t JOIN r ON r.platform = t.platform AND r.date IN (t.date, t.prev_date)),
b AS (SELECT * FROM a UNION ALL SELECT * REPLACE ('TOTAL' AS dmc3) FROM a),
c AS (SELECT platform, date, prev_date, dmc3, coalesce(sum(cost) FILTER (WHERE spent = date), 0) AS cost, coalesce(sum(cost) FILTER (WHERE spent = prev_date), 0) AS prev_cost,
             coalesce(sum(expected) FILTER (WHERE spent = date), 0) AS expected_cost, coalesce(sum(expected) FILTER (WHERE spent = prev_date), 0) AS prev_expected_cost FROM b GROUP BY ALL),
x AS (SELECT *, CASE WHEN prev_cost <> 0 THEN (cost / prev_cost - 1) * 100 WHEN cost = 0 THEN 0 ELSE 100 END AS cost_pct,
             CASE WHEN prev_expected_cost <> 0 THEN (expected_cost / prev_expected_cost - 1) * 100 WHEN expected_cost = 0 THEN 0 ELSE 100 END AS expected_pct FROM c)
SELECT platform, date, prev_date, dmc3, cost, prev_cost, cost_pct, expected_cost, prev_expected_cost, expected_pct, abs(expected_pct) > 10 AS alert FROM x
