-- Last-month cost cells held as text, parsed where they are numbers.
WITH c AS (
  SELECT sheet_row, 'cost_vat_lm' AS column_name, cost_vat_lm AS raw FROM traffic_sheet
  UNION ALL SELECT sheet_row, 'cost_non_vat_lm', cost_non_vat_lm FROM traffic_sheet),
t AS (SELECT *, trim(raw) AS s FROM c WHERE raw IS NOT NULL),
v AS (SELECT sheet_row, column_name, raw,
             CASE WHEN regexp_full_match(s, '-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?')
                  THEN CAST(replace(s, ',', '') AS DOUBLE) END AS value
      FROM t)
SELECT sheet_row, column_name, raw, value, value IS NOT NULL AS valid FROM v
