-- Run-rate channels with actual spend but no usable plan.
WITH pairs AS (
  SELECT sheet_row, dmc3, 'budget' AS channel, plan_budget AS plan, actual_digital AS actual FROM run_rate_sheet
  UNION ALL SELECT sheet_row, dmc3, 'fb_catalog', plan_fb_catalog, actual_fb_catalog FROM run_rate_sheet
  UNION ALL SELECT sheet_row, dmc3, 'fb', plan_fb, actual_fb FROM run_rate_sheet
  UNION ALL SELECT sheet_row, dmc3, 'gg', plan_gg, actual_gg FROM run_rate_sheet
  UNION ALL SELECT sheet_row, dmc3, 'tt', plan_tt, actual_tt FROM run_rate_sheet
  UNION ALL SELECT sheet_row, dmc3, 'dynamic', plan_new_camp_dynamic_search, actual_new_camp_dynamic_search FROM run_rate_sheet
  UNION ALL SELECT sheet_row, dmc3, 'criteo_re', plan_criteo_re, actual_criteo_re FROM run_rate_sheet
  UNION ALL SELECT sheet_row, dmc3, 'criteo_new', plan_criteo_new, actual_criteo_new FROM run_rate_sheet)
SELECT sheet_row, dmc3, channel, plan, actual FROM pairs
WHERE coalesce(plan, 0) = 0 AND actual IS NOT NULL AND actual <> 0
