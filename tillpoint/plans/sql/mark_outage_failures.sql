WITH marked AS (
  SELECT p.*, EXISTS (SELECT 1 FROM outage_log o WHERE o.provider = p.provider
                      AND p.transaction_datetime BETWEEN o.start_datetime AND o.end_datetime) AS in_outage
  FROM payments p
)
SELECT * REPLACE (CASE WHEN in_outage THEN 'Failed' ELSE status END AS status) FROM marked
