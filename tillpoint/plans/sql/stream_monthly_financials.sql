WITH d AS (SELECT DISTINCT * FROM payments),
k AS (SELECT * FROM d WHERE received_at <= transaction_datetime + INTERVAL 7 DAY AND status = 'Success')
SELECT strftime(transaction_datetime, '%Y-%m') AS month, count(*) AS total_txns,
       round(sum(amount_mad), 2) AS total_gmv_mad, round(sum(amount_mad * commission_rate), 2) AS net_revenue_mad
FROM k GROUP BY 1 ORDER BY 1
