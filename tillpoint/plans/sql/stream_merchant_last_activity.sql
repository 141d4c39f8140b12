WITH d AS (SELECT DISTINCT * FROM payments)
SELECT merchant_id, max(transaction_datetime) AS last_active, count(*) AS successful_txns
FROM d WHERE status = 'Success' AND merchant_id IS NOT NULL GROUP BY 1
