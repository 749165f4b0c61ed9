-- Days without an export between each account's first and last export day.
WITH d AS (
  SELECT DISTINCT 'fb' AS platform, account_id, CAST(exported_at AS DATE) AS day FROM fb_ad_daily
  UNION SELECT DISTINCT 'gg', account_id, CAST(exported_at AS DATE) FROM gg_ad_daily),
s AS (SELECT platform, account_id, min(day) AS lo, max(day) AS hi FROM d GROUP BY ALL),
cal AS (SELECT platform, account_id, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS missing_day
        FROM s WHERE hi - lo > 1)
SELECT c.platform, c.account_id, c.missing_day FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.platform = c.platform AND d.account_id = c.account_id
                  AND d.day = c.missing_day)
