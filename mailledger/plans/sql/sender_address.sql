-- Sender address: text after the last '<', '>' stripped from both ends, then white space.
WITH first AS (
  SELECT * FROM mail_messages
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY exported_at) = 1
), raw AS (
  SELECT message_id, list_filter(payload.headers, lambda h: h.name = 'From')[1].value AS v FROM first
)
SELECT message_id,
       coalesce(regexp_replace(trim(string_split(v, '<')[-1], '>'), '^\s+|\s+$', '', 'g'), '') AS sender
FROM raw
