-- Month-to-date platform spend per sheet category against its plans.
WITH f AS (SELECT f.* FROM fb_ad_daily f JOIN (SELECT account_id, date, max(export_id) AS export_id FROM fb_ad_daily WHERE date IS NOT NULL GROUP BY ALL) w USING (account_id, date, export_id)), g AS (SELECT g.* FROM gg_ad_daily g JOIN (SELECT account_id, date, max(export_id) AS export_id FROM gg_ad_daily WHERE date IS NOT NULL GROUP BY ALL) w USING (account_id, date, export_id)),
l AS (SELECT max(date) AS latest FROM (SELECT date FROM f UNION ALL SELECT date FROM g)),
m AS (SELECT CAST(date_trunc('month', latest) AS DATE) AS month, latest FROM l),
fa AS (SELECT coalesce(dmc3, 'KHÁC') AS dmc3, coalesce(sum(CAST(cost AS DOUBLE)), 0.0) AS fb_actual
       FROM f, m WHERE date >= m.month AND date <= m.latest GROUP BY ALL),
ga AS (SELECT coalesce(dmc3, 'KHÁC') AS dmc3, coalesce(sum(cost), 0.0) AS gg_actual
       FROM g, m WHERE date >= m.month AND date <= m.latest GROUP BY ALL)
SELECT s.sheet_row, s.dmc3, m.month, coalesce(fa.fb_actual, 0.0) AS fb_actual,
       coalesce(ga.gg_actual, 0.0) AS gg_actual, s.plan_fb, s.plan_gg,
       CASE WHEN s.plan_fb <> 0 THEN coalesce(fa.fb_actual, 0.0) / s.plan_fb * 100 END AS fb_vs_plan,
       CASE WHEN s.plan_gg <> 0 THEN coalesce(ga.gg_actual, 0.0) / s.plan_gg * 100 END AS gg_vs_plan
FROM run_rate_sheet s CROSS JOIN m
LEFT JOIN fa ON fa.dmc3 = s.dmc3 LEFT JOIN ga ON ga.dmc3 = s.dmc3
WHERE s.dmc3 IS NOT NULL
