WITH counting AS (
  SELECT merchant_id, transaction_datetime AS paid_at, min(received_at) AS arrived
  FROM payments
  WHERE status = 'Success' AND received_at < transaction_datetime + INTERVAL 15 DAY AND merchant_id IN (SELECT merchant_id FROM merchant_roster)
  GROUP BY ALL
)
SELECT merchant_id, paid_at AS last_active, paid_at + INTERVAL 15 DAY AS alert_at
FROM counting c
WHERE paid_at + INTERVAL 15 DAY <= least(TIMESTAMP '2026-06-30 23:59:59', (SELECT max(received_at) FROM payments))
  AND NOT EXISTS (SELECT 1 FROM counting l WHERE l.merchant_id = c.merchant_id AND l.paid_at > c.paid_at AND l.arrived < c.paid_at + INTERVAL 15 DAY)
