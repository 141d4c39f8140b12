SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1
