-- Run-rate KPIs for every labelled sheet row (ratios NULL without a plan).
SELECT sheet_row, dmc3,
  round(CAST(int64_field_2 AS DOUBLE) / 1e9, 2) AS target_sales,
  round(sales * 100, 2) AS sales,
  round(mom * 100, 2) AS mom,
  round(plan_budget_perc * 100, 2) AS actual_budget_perc,
  round(float_field_9 * 100, 2) AS plan_budget_perc,
  CASE WHEN plan_budget <> 0 THEN round(actual_digital / plan_budget * 100, 2) END AS actual_vs_plan_budget,
  CASE WHEN plan_fb_catalog <> 0 THEN round(actual_fb_catalog / plan_fb_catalog * 100, 2) END AS actual_vs_plan_fb_catalog,
  CASE WHEN plan_fb <> 0 THEN round(actual_fb / plan_fb * 100, 2) END AS actual_vs_plan_fb,
  CASE WHEN plan_gg <> 0 THEN round(actual_gg / plan_gg * 100, 2) END AS actual_vs_plan_gg,
  CASE WHEN plan_tt <> 0 THEN round(actual_tt / plan_tt * 100, 2) END AS actual_vs_plan_tt,
  CASE WHEN plan_new_camp_dynamic_search <> 0
       THEN round(actual_new_camp_dynamic_search / plan_new_camp_dynamic_search * 100, 2) END AS actual_vs_plan_dynamic,
  CASE WHEN plan_criteo_re <> 0 THEN round(actual_criteo_re / plan_criteo_re * 100, 2) END AS actual_vs_plan_criteo_re,
  CASE WHEN plan_criteo_new <> 0 THEN round(actual_criteo_new / plan_criteo_new * 100, 2) END AS actual_vs_plan_criteo_new
FROM run_rate_sheet
WHERE dmc3 IS NOT NULL
