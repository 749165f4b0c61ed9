-- Social-ads history: per (account_id, date) the rows of the account's
-- largest export_id carrying that date; NULL dates dropped, repeats kept.
SELECT f.*
FROM fb_ad_daily f
JOIN (SELECT account_id, date, max(export_id) AS export_id
      FROM fb_ad_daily WHERE date IS NOT NULL GROUP BY account_id, date) w
  ON f.account_id = w.account_id AND f.date = w.date AND f.export_id = w.export_id
