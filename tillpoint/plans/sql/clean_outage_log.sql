SELECT outage_id, provider, start_datetime, end_datetime, regexp_replace(reason, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS reason FROM outage_log
