SELECT merchant_id, transaction_datetime, amount_mad, provider, count(*) AS rows,
       count(DISTINCT transaction_id) AS distinct_ids,
       arg_min(transaction_id, (received_at, transaction_id)) AS kept_transaction_id,
       list_sort(list(DISTINCT status)) AS statuses
FROM payments GROUP BY merchant_id, transaction_datetime, amount_mad, provider HAVING count(*) > 1
