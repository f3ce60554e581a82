-- Attachment parts without fetched blobs, and blobs without a part.
WITH first AS (
  SELECT * FROM mail_messages
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY exported_at) = 1
), parts AS (
  SELECT DISTINCT message_id, p.body.attachmentId AS attachment_id
  FROM (SELECT message_id, unnest(payload.parts) AS p FROM first)
  WHERE coalesce(p.filename, '') <> '' AND coalesce(p.body.attachmentId, '') <> ''
), blobs AS (
  SELECT message_id, attachment_id, count(*) AS blob_rows FROM mail_attachments GROUP BY ALL
)
SELECT coalesce(p.message_id, b.message_id) AS message_id,
       coalesce(p.attachment_id, b.attachment_id) AS attachment_id,
       CASE WHEN p.message_id IS NULL THEN 'orphan_blob' ELSE 'missing_blob' END AS problem,
       coalesce(b.blob_rows, 0) AS blob_rows
FROM parts p FULL OUTER JOIN blobs b
  ON p.message_id = b.message_id AND p.attachment_id = b.attachment_id
WHERE p.message_id IS NULL OR b.message_id IS NULL
