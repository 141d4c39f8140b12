SELECT DISTINCT * FROM payments
