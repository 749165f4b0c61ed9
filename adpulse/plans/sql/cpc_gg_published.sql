-- Dense search-ads published table: every present date x category x channel,
-- plus a zero-filled TOTAL per (date, channel), with percent changes.
WITH hist AS (
  SELECT g.* FROM gg_ad_daily g
  JOIN (SELECT account_id, date, max(export_id) AS export_id
        FROM gg_ad_daily WHERE date IS NOT NULL GROUP BY account_id, date) w
    ON g.account_id = w.account_id AND g.date = w.date AND g.export_id = w.export_id),
lab AS (SELECT date, coalesce(dmc3, 'KHÁC') AS dmc3, coalesce(channel, 'KHÁC') AS channel,
               cost, clicks FROM hist),
agg AS (SELECT date, dmc3, channel, sum(cost) AS cost, sum(clicks) AS clicks
        FROM lab GROUP BY date, dmc3, channel),
dates AS (SELECT DISTINCT date FROM agg),
cats AS (SELECT DISTINCT dmc3 FROM agg),
chans AS (SELECT DISTINCT channel FROM agg),
detail AS (
  SELECT d.date, c.dmc3, h.channel, a.cost, a.clicks
  FROM dates d CROSS JOIN cats c CROSS JOIN chans h
  LEFT JOIN agg a ON a.date = d.date AND a.dmc3 = c.dmc3 AND a.channel = h.channel),
tot AS (
  SELECT d.date, 'TOTAL' AS dmc3, h.channel, t.cost, t.clicks
  FROM dates d CROSS JOIN chans h
  LEFT JOIN (SELECT date, channel, sum(cost) AS cost, sum(clicks) AS clicks
             FROM agg GROUP BY date, channel) t
    ON t.date = d.date AND t.channel = h.channel),
u AS (
  SELECT date, dmc3, channel, coalesce(cost, 0.0) AS cost,
         coalesce(CASE WHEN clicks = 0 THEN 0.0 ELSE cost / clicks / 23500 END, 0.0) AS cpc
  FROM (SELECT * FROM detail UNION ALL SELECT * FROM tot) x),
p AS (
  SELECT *, coalesce(lag(cost) OVER w, cost) AS prev_cost,
            coalesce(lag(cpc) OVER w, cpc) AS prev_cpc
  FROM u WINDOW w AS (PARTITION BY dmc3, channel ORDER BY date))
SELECT date, dmc3, channel, cost, cpc, prev_cost, prev_cpc,
       CASE WHEN prev_cost <> 0 THEN (cost / prev_cost - 1) * 100
            WHEN cost = 0 THEN 0.0 ELSE 100.0 END AS cost_pct,
       CASE WHEN prev_cpc <> 0 THEN (cpc / prev_cpc - 1) * 100
            WHEN cpc = 0 THEN 0.0 ELSE 100.0 END AS cpc_pct
FROM p
