-- What each export did to history: rows read, refused, kept; dates superseded.
WITH r AS (
  SELECT 'fb' AS platform, export_id, account_id, date FROM fb_ad_daily
  UNION ALL SELECT 'gg', export_id, account_id, date FROM gg_ad_daily),
w AS (SELECT platform, account_id, date, max(export_id) AS kept_id
      FROM r WHERE date IS NOT NULL GROUP BY ALL)
SELECT r.platform, r.export_id, r.account_id,
       count(*) AS rows_read,
       count(*) FILTER (WHERE r.date IS NULL) AS null_date_rows,
       count(DISTINCT r.date) AS dates,
       count(*) FILTER (WHERE r.export_id = w.kept_id) AS rows_kept,
       count(DISTINCT r.date) - count(DISTINCT CASE WHEN r.export_id = w.kept_id THEN r.date END) AS dates_superseded
FROM r LEFT JOIN w ON w.platform = r.platform AND w.account_id = r.account_id AND w.date = r.date
GROUP BY r.platform, r.export_id, r.account_id
