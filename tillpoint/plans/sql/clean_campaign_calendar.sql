SELECT campaign_id, regexp_replace(campaign_name, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS campaign_name, start_date, end_date,
       array_to_string(list_transform(regexp_extract_all(regexp_replace(target_service, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN (CASE WHEN w[1] = 'ß' THEN 'Ss' ELSE upper(w[1]) END) || lower(w[2:]) ELSE w END), '') AS target_service, target_provider, budget
FROM campaign_calendar
