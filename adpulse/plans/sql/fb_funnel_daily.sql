-- Social-ads funnel per date and category with the rates between steps.
WITH hist AS (SELECT f.* FROM fb_ad_daily f JOIN (SELECT account_id, date, max(export_id) AS export_id FROM fb_ad_daily WHERE date IS NOT NULL GROUP BY ALL) w USING (account_id, date, export_id)),
a AS (SELECT date, coalesce(dmc3, 'KHÁC') AS dmc3,
             CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
             CAST(coalesce(sum(landing_page_views), 0) AS BIGINT) AS views,
             CAST(coalesce(sum(website_adds_to_cart), 0) AS BIGINT) AS carts,
             sum(cost) AS cost
      FROM hist GROUP BY ALL)
SELECT date, dmc3, impressions, views, carts,
       CASE WHEN impressions <> 0 THEN views / impressions END AS view_rate,
       CASE WHEN views <> 0 THEN carts / views END AS cart_rate,
       CASE WHEN carts <> 0 THEN cost / carts / 23500 END AS cost_per_cart
FROM a
