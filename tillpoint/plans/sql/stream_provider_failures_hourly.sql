WITH d AS (SELECT DISTINCT * FROM payments),
k AS (SELECT * FROM d WHERE received_at <= transaction_datetime + INTERVAL 1 DAY),
g AS (
  SELECT provider, date_trunc('hour', transaction_datetime) AS window_start, count(*) AS attempts,
         count(*) FILTER (WHERE status = 'Failed') AS failed_txns
  FROM k GROUP BY 1, 2
)
SELECT provider, window_start, window_start + INTERVAL 1 HOUR AS window_end, attempts, failed_txns,
       (sign(failed_txns) * sign(attempts) * ((2 * abs(failed_txns) * 10000 + abs(attempts)) // nullif(2 * abs(attempts), 0)) / 100.0) AS failure_rate_pct
FROM g
