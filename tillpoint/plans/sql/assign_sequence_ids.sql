SELECT printf('TXN%06d', row_number() OVER (ORDER BY transaction_datetime, transaction_id, received_at)) AS sequence_id,
       transaction_id, transaction_datetime, received_at
FROM payments
