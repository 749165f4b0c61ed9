-- Dense social-ads published table: every present date x every category,
-- plus a daily TOTAL, with previous-present-date values and percent changes.
WITH hist AS (
  SELECT f.* FROM fb_ad_daily f
  JOIN (SELECT account_id, date, max(export_id) AS export_id
        FROM fb_ad_daily WHERE date IS NOT NULL GROUP BY account_id, date) w
    ON f.account_id = w.account_id AND f.date = w.date AND f.export_id = w.export_id),
lab AS (SELECT date, coalesce(dmc3, 'KHÁC') AS dmc3, cost, landing_page_views AS v FROM hist),
agg AS (SELECT date, dmc3, sum(cost) AS cost, sum(v) AS v FROM lab GROUP BY date, dmc3),
dates AS (SELECT DISTINCT date FROM agg),
cats AS (SELECT DISTINCT dmc3 FROM agg),
detail AS (
  SELECT d.date, c.dmc3, coalesce(a.cost, 0) AS cost,
         coalesce(CASE WHEN a.v = 0 THEN 0.0 ELSE a.cost / a.v / 23500 END, 0.0) AS cpc
  FROM dates d CROSS JOIN cats c
  LEFT JOIN agg a ON a.date = d.date AND a.dmc3 = c.dmc3),
tot AS (
  SELECT date, 'TOTAL' AS dmc3, sum(cost) AS cost,
         CASE WHEN sum(v) = 0 THEN 0.0 ELSE sum(cost) / sum(v) / 23500 END AS cpc
  FROM agg GROUP BY date),
u AS (SELECT * FROM detail UNION ALL SELECT * FROM tot),
p AS (
  SELECT *, coalesce(lag(cost) OVER w, cost) AS prev_cost,
            coalesce(lag(cpc) OVER w, cpc) AS prev_cpc
  FROM u WINDOW w AS (PARTITION BY dmc3 ORDER BY date))
SELECT date, dmc3, CAST(cost AS BIGINT) AS cost, cpc,
       CAST(prev_cost AS BIGINT) AS prev_cost, prev_cpc,
       CASE WHEN prev_cost <> 0 THEN (cost / prev_cost - 1) * 100
            WHEN cost = 0 THEN 0.0 ELSE 100.0 END AS cost_pct,
       CASE WHEN prev_cpc <> 0 THEN (cpc / prev_cpc - 1) * 100
            WHEN cpc = 0 THEN 0.0 ELSE 100.0 END AS cpc_pct
FROM p
