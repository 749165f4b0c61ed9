-- Spend, visits and results per landing page (address up to its first ? or #).
WITH fb AS (SELECT f.* FROM fb_ad_daily f JOIN (SELECT account_id, date, max(export_id) AS export_id FROM fb_ad_daily WHERE date IS NOT NULL GROUP BY ALL) w USING (account_id, date, export_id)),
gg AS (SELECT f.* FROM gg_ad_daily f JOIN (SELECT account_id, date, max(export_id) AS export_id FROM gg_ad_daily WHERE date IS NOT NULL GROUP BY ALL) w USING (account_id, date, export_id)),
rows AS (
  SELECT regexp_extract(url, '^[^?#]*') AS p, url IS NULL AS none, CAST(cost AS DOUBLE) AS fc, landing_page_views AS fv,
         website_adds_to_cart AS fa, 0.0 AS gc, 0 AS gk, 0.0 AS gv FROM fb
  UNION ALL
  SELECT regexp_extract(url, '^[^?#]*'), url IS NULL, 0, 0, 0, cost, clicks, conversions FROM gg),
sums AS (SELECT CASE WHEN none THEN NULL ELSE p END AS landing_page, coalesce(sum(fc), 0) AS fb_cost,
                CAST(coalesce(sum(fv), 0) AS BIGINT) AS fb_views, CAST(coalesce(sum(fa), 0) AS BIGINT) AS fb_carts,
                coalesce(sum(gc), 0) AS gg_cost, CAST(coalesce(sum(gk), 0) AS BIGINT) AS gg_clicks,
                coalesce(sum(gv), 0) AS gg_conversions FROM rows GROUP BY ALL)
SELECT landing_page, fb_cost, fb_views, fb_carts, CASE WHEN fb_views = 0 THEN 0 ELSE fb_cost / fb_views / 23500 END AS fb_cpc,
       gg_cost, gg_clicks, gg_conversions, CASE WHEN gg_clicks = 0 THEN 0 ELSE gg_cost / gg_clicks / 23500 END AS gg_cpc
FROM sums
