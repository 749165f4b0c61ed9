-- Entirely empty rows of the two budget sheet windows.
SELECT 'run_rate' AS sheet, sheet_row FROM run_rate_sheet
WHERE COLUMNS(* EXCLUDE (sheet_row)) IS NULL
UNION ALL
SELECT 'traffic', sheet_row FROM traffic_sheet
WHERE COLUMNS(* EXCLUDE (sheet_row)) IS NULL
