WITH clean_tx AS (
  SELECT transaction_id, merchant_id, transaction_datetime,
         array_to_string(list_transform(regexp_extract_all(regexp_replace(service, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN (CASE WHEN w[1] = 'ß' THEN 'Ss' ELSE upper(w[1]) END) || lower(w[2:]) ELSE w END), '') AS service,
         regexp_replace(provider, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS provider,
         amount_mad, commission_rate,
         array_to_string(list_transform(regexp_extract_all(regexp_replace(payment_method, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN (CASE WHEN w[1] = 'ß' THEN 'Ss' ELSE upper(w[1]) END) || lower(w[2:]) ELSE w END), '') AS payment_method,
         array_to_string(list_transform(regexp_extract_all(regexp_replace(status, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN (CASE WHEN w[1] = 'ß' THEN 'Ss' ELSE upper(w[1]) END) || lower(w[2:]) ELSE w END), '') AS status,
         campaign_id
  FROM payments
  QUALIFY row_number() OVER (PARTITION BY merchant_id, transaction_datetime, amount_mad, provider
                             ORDER BY received_at, transaction_id) = 1
), fact AS (SELECT * FROM clean_tx WHERE amount_mad > 0), m AS (
  SELECT strftime(transaction_datetime, '%Y-%m') AS month,
         sum(amount_mad) AS gmv, sum(amount_mad * commission_rate) AS rev, count(*) AS n
  FROM fact WHERE status = 'Success' GROUP BY 1
), g AS (SELECT *, lag(rev) OVER (ORDER BY month) AS prev FROM m)
SELECT month,
       round(gmv, 2) AS total_gmv_mad,
       round(rev, 2) AS net_revenue_mad,
       n AS total_txns,
       (sign(CAST((rev) * 1000000 AS HUGEINT)) * sign(CAST((gmv) * 100 AS HUGEINT)) * ((2 * abs(CAST((rev) * 1000000 AS HUGEINT)) * 10 + abs(CAST((gmv) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((gmv) * 100 AS HUGEINT)), 0)) / 1000.0) AS blended_take_rate_pct,
       (sign(CAST((rev - prev) * 1000000 AS HUGEINT)) * sign(CAST((prev) * 1000000 AS HUGEINT)) * ((2 * abs(CAST((rev - prev) * 1000000 AS HUGEINT)) * 10000 + abs(CAST((prev) * 1000000 AS HUGEINT))) // nullif(2 * abs(CAST((prev) * 1000000 AS HUGEINT)), 0)) / 100.0) AS mom_net_revenue_growth_pct
FROM g ORDER BY month DESC
