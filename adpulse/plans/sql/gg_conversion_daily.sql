-- Search-ads clicks, conversions and cost per conversion per day and labels.
WITH hist AS (SELECT g.* FROM gg_ad_daily g JOIN (SELECT account_id, date, max(export_id) AS export_id FROM gg_ad_daily WHERE date IS NOT NULL GROUP BY ALL) w USING (account_id, date, export_id)),
a AS (SELECT date, coalesce(dmc3, 'KHÁC') AS dmc3, coalesce(channel, 'KHÁC') AS channel,
             CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
             coalesce(sum(conversions), 0.0) AS conversions,
             coalesce(sum(cost), 0.0) AS cost
      FROM hist GROUP BY ALL)
SELECT date, dmc3, channel, clicks, conversions, cost,
       CASE WHEN clicks <> 0 THEN conversions / clicks END AS conv_rate,
       CASE WHEN conversions <> 0 THEN cost / conversions / 23500 END AS cost_per_conv
FROM a
