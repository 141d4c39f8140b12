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
)
SELECT * FROM clean_tx WHERE amount_mad > 0
