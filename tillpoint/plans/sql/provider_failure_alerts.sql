WITH feed AS (SELECT DISTINCT ON (transaction_id, received_at) * FROM payments),
hours AS (
  SELECT provider, date_trunc('hour', transaction_datetime) AS window_start, count(*) AS attempts,
         count(*) FILTER (status = 'Failed') AS failed_txns
  FROM feed WHERE received_at <= transaction_datetime + INTERVAL 24 HOUR GROUP BY 1, 2
), compared AS (
  SELECT h.provider, h.window_start, h.window_start + INTERVAL 1 HOUR AS window_end, h.attempts, h.failed_txns,
         sum(b.attempts) AS usual_attempts, sum(b.failed_txns) AS usual_failed
  FROM hours h JOIN hours b ON b.provider = h.provider AND b.window_start < h.window_start
   AND b.window_start >= h.window_start - INTERVAL 168 HOUR AND hour(b.window_start) = hour(h.window_start)
  GROUP BY ALL
)
SELECT provider, window_start, window_end, attempts, failed_txns,
       ((20000 * failed_txns + attempts) // (2 * attempts)) / 100.0 AS failure_rate_pct,
       ((20000 * usual_failed + usual_attempts) // (2 * usual_attempts)) / 100.0 AS baseline_rate_pct
FROM compared
WHERE window_end + INTERVAL 24 HOUR <= (SELECT max(received_at) FROM payments)
  AND 100 * (failed_txns * usual_attempts - usual_failed * attempts) > 20 * attempts * usual_attempts
