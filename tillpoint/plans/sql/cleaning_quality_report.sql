WITH g AS (
  SELECT amount_mad, count(*) AS n FROM payments GROUP BY merchant_id, transaction_datetime, amount_mad, provider
), pay AS (
  SELECT 'payments' AS table_name, sum(n) AS input_rows, sum(n) - count(*) AS duplicates_removed,
         count(*) FILTER (WHERE amount_mad <= 0) AS invalid_amounts,
         count(*) FILTER (WHERE amount_mad IS NULL) AS null_amounts
  FROM g
), t AS (
  SELECT 'merchant_roster' AS table_name, count(*) AS input_rows, count(*) - count(DISTINCT merchant_id) AS duplicates_removed,
         0 AS invalid_amounts, 0 AS null_amounts FROM merchant_roster
  UNION ALL SELECT 'campaign_calendar', count(*), 0, 0, 0 FROM campaign_calendar
  UNION ALL SELECT 'outage_log', count(*), 0, 0, 0 FROM outage_log
  UNION ALL SELECT * FROM pay
)
SELECT *, input_rows - duplicates_removed - invalid_amounts - null_amounts AS output_rows FROM t
