WITH shops AS (
  SELECT merchant_id,
         regexp_replace(store_name, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS store_name,
         array_to_string(list_transform(regexp_extract_all(regexp_replace(city, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN (CASE WHEN w[1] = 'ß' THEN 'Ss' ELSE upper(w[1]) END) || lower(w[2:]) ELSE w END), '') AS city,
         join_date,
         array_to_string(list_transform(regexp_extract_all(regexp_replace(segment, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN (CASE WHEN w[1] = 'ß' THEN 'Ss' ELSE upper(w[1]) END) || lower(w[2:]) ELSE w END), '') AS segment
  FROM merchant_roster
  QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY line_no) = 1
), clean_tx AS (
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
), fact AS (SELECT * FROM clean_tx WHERE amount_mad > 0),
camp AS (SELECT campaign_id, regexp_replace(campaign_name, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS campaign_name, start_date, end_date,
                array_to_string(list_transform(regexp_extract_all(regexp_replace(target_service, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN (CASE WHEN w[1] = 'ß' THEN 'Ss' ELSE upper(w[1]) END) || lower(w[2:]) ELSE w END), '') AS target_service, target_provider, budget FROM campaign_calendar),
outg AS (SELECT outage_id, provider, start_datetime, end_datetime, regexp_replace(reason, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS reason FROM outage_log),
checks AS (
  SELECT 'dim_merchant' AS table_name, 'merchant_id' AS column_name, 'primary_key_duplicate' AS rule,
         count(merchant_id) - count(DISTINCT merchant_id) AS violations FROM shops
  UNION ALL SELECT 'dim_merchant', 'merchant_id', 'not_null', count(*) FILTER (WHERE merchant_id IS NULL) FROM shops
  UNION ALL SELECT 'dim_merchant', 'store_name', 'not_null', count(*) FILTER (WHERE store_name IS NULL) FROM shops
  UNION ALL SELECT 'dim_merchant', 'city', 'not_null', count(*) FILTER (WHERE city IS NULL) FROM shops
  UNION ALL SELECT 'dim_merchant', 'join_date', 'not_null', count(*) FILTER (WHERE join_date IS NULL) FROM shops
  UNION ALL SELECT 'dim_merchant', 'segment', 'not_null', count(*) FILTER (WHERE segment IS NULL) FROM shops
  UNION ALL SELECT 'dim_merchant', 'merchant_id', 'max_length', count(*) FILTER (WHERE length(merchant_id) > 50) FROM shops
  UNION ALL SELECT 'dim_merchant', 'store_name', 'max_length', count(*) FILTER (WHERE length(store_name) > 100) FROM shops
  UNION ALL SELECT 'dim_merchant', 'city', 'max_length', count(*) FILTER (WHERE length(city) > 50) FROM shops
  UNION ALL SELECT 'dim_merchant', 'segment', 'max_length', count(*) FILTER (WHERE length(segment) > 50) FROM shops
  UNION ALL SELECT 'dim_campaign', 'campaign_id', 'primary_key_duplicate', count(campaign_id) - count(DISTINCT campaign_id) FROM camp
  UNION ALL SELECT 'dim_campaign', 'campaign_id', 'not_null', count(*) FILTER (WHERE campaign_id IS NULL) FROM camp
  UNION ALL SELECT 'dim_campaign', 'campaign_name', 'not_null', count(*) FILTER (WHERE campaign_name IS NULL) FROM camp
  UNION ALL SELECT 'dim_campaign', 'start_date', 'not_null', count(*) FILTER (WHERE start_date IS NULL) FROM camp
  UNION ALL SELECT 'dim_campaign', 'end_date', 'not_null', count(*) FILTER (WHERE end_date IS NULL) FROM camp
  UNION ALL SELECT 'dim_campaign', 'target_service', 'not_null', count(*) FILTER (WHERE target_service IS NULL) FROM camp
  UNION ALL SELECT 'dim_campaign', 'budget', 'not_null', count(*) FILTER (WHERE budget IS NULL) FROM camp
  UNION ALL SELECT 'dim_campaign', 'campaign_name', 'max_length', count(*) FILTER (WHERE length(campaign_name) > 100) FROM camp
  UNION ALL SELECT 'dim_campaign', 'target_service', 'max_length', count(*) FILTER (WHERE length(target_service) > 50) FROM camp
  UNION ALL SELECT 'dim_campaign', 'target_provider', 'max_length', count(*) FILTER (WHERE length(target_provider) > 50) FROM camp
  UNION ALL SELECT 'dim_outage', 'outage_id', 'primary_key_duplicate', count(outage_id) - count(DISTINCT outage_id) FROM outg
  UNION ALL SELECT 'dim_outage', 'outage_id', 'not_null', count(*) FILTER (WHERE outage_id IS NULL) FROM outg
  UNION ALL SELECT 'dim_outage', 'provider', 'not_null', count(*) FILTER (WHERE provider IS NULL) FROM outg
  UNION ALL SELECT 'dim_outage', 'start_datetime', 'not_null', count(*) FILTER (WHERE start_datetime IS NULL) FROM outg
  UNION ALL SELECT 'dim_outage', 'end_datetime', 'not_null', count(*) FILTER (WHERE end_datetime IS NULL) FROM outg
  UNION ALL SELECT 'dim_outage', 'reason', 'not_null', count(*) FILTER (WHERE reason IS NULL) FROM outg
  UNION ALL SELECT 'dim_outage', 'provider', 'max_length', count(*) FILTER (WHERE length(provider) > 50) FROM outg
  UNION ALL SELECT 'dim_outage', 'reason', 'max_length', count(*) FILTER (WHERE length(reason) > 255) FROM outg
  UNION ALL SELECT 'fact_transaction', 'transaction_id', 'primary_key_duplicate', count(transaction_id) - count(DISTINCT transaction_id) FROM fact
  UNION ALL SELECT 'fact_transaction', 'transaction_id', 'not_null', count(*) FILTER (WHERE transaction_id IS NULL) FROM fact
  UNION ALL SELECT 'fact_transaction', 'transaction_datetime', 'not_null', count(*) FILTER (WHERE transaction_datetime IS NULL) FROM fact
  UNION ALL SELECT 'fact_transaction', 'service', 'not_null', count(*) FILTER (WHERE service IS NULL) FROM fact
  UNION ALL SELECT 'fact_transaction', 'provider', 'not_null', count(*) FILTER (WHERE provider IS NULL) FROM fact
  UNION ALL SELECT 'fact_transaction', 'amount_mad', 'not_null', count(*) FILTER (WHERE amount_mad IS NULL) FROM fact
  UNION ALL SELECT 'fact_transaction', 'commission_rate', 'not_null', count(*) FILTER (WHERE commission_rate IS NULL) FROM fact
  UNION ALL SELECT 'fact_transaction', 'payment_method', 'not_null', count(*) FILTER (WHERE payment_method IS NULL) FROM fact
  UNION ALL SELECT 'fact_transaction', 'status', 'not_null', count(*) FILTER (WHERE status IS NULL) FROM fact
  UNION ALL SELECT 'fact_transaction', 'transaction_id', 'max_length', count(*) FILTER (WHERE length(transaction_id) > 50) FROM fact
  UNION ALL SELECT 'fact_transaction', 'merchant_id', 'max_length', count(*) FILTER (WHERE length(merchant_id) > 50) FROM fact
  UNION ALL SELECT 'fact_transaction', 'service', 'max_length', count(*) FILTER (WHERE length(service) > 50) FROM fact
  UNION ALL SELECT 'fact_transaction', 'provider', 'max_length', count(*) FILTER (WHERE length(provider) > 50) FROM fact
  UNION ALL SELECT 'fact_transaction', 'payment_method', 'max_length', count(*) FILTER (WHERE length(payment_method) > 50) FROM fact
  UNION ALL SELECT 'fact_transaction', 'status', 'max_length', count(*) FILTER (WHERE length(status) > 50) FROM fact
  UNION ALL SELECT 'fact_transaction', 'merchant_id', 'foreign_key', count(*) FROM fact f
    WHERE f.merchant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shops s WHERE s.merchant_id = f.merchant_id)
)
SELECT * FROM checks WHERE violations > 0
