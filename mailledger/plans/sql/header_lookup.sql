-- First exact-case From, Subject and Date header of each message's earliest export.
WITH first AS (
  SELECT * FROM mail_messages
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY exported_at) = 1
)
SELECT message_id,
       list_filter(payload.headers, lambda h: h.name = 'From')[1].value AS from_value,
       list_filter(payload.headers, lambda h: h.name = 'Subject')[1].value AS subject,
       list_filter(payload.headers, lambda h: h.name = 'Date')[1].value AS date_value
FROM first
