SELECT transaction_id, transaction_datetime,
       CAST(transaction_datetime AS DATE) BETWEEN DATE '2026-02-18' AND DATE '2026-03-19' AS in_season
FROM payments
