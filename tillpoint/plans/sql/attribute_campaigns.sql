WITH attributed AS (
  SELECT p.* REPLACE ((
    SELECT min(c.campaign_id) FROM campaign_calendar c
    WHERE CAST(p.transaction_datetime AS DATE) BETWEEN c.start_date AND c.end_date
      AND lower(regexp_replace(p.service, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g')) = lower(regexp_replace(c.target_service, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g'))
      AND (c.target_provider IS NULL OR c.target_provider = regexp_replace(p.provider, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g'))
  ) AS campaign_id)
  FROM payments p
)
SELECT * FROM attributed
