-- Social-ads spend and cost per click per account, date and category.
WITH hist AS (SELECT f.* FROM fb_ad_daily f JOIN (SELECT account_id, date, max(export_id) AS export_id FROM fb_ad_daily WHERE date IS NOT NULL GROUP BY ALL) w USING (account_id, date, export_id)),
a AS (SELECT account_id, date, coalesce(dmc3, 'KHÁC') AS dmc3, count(*) AS rows,
             CAST(sum(cost) AS BIGINT) AS cost,
             CAST(sum(landing_page_views) AS BIGINT) AS views
      FROM hist GROUP BY ALL)
SELECT account_id, date, dmc3, rows, cost, views,
       CASE WHEN views = 0 THEN 0.0 ELSE cost / views / 23500 END AS cpc
FROM a
