-- One row per message: the earliest export's dates and labels (NULLs kept), and the number of export rows.
SELECT message_id, received_at, exported_at, labels, exports
FROM (
    SELECT message_id, received_at, exported_at, labels,
           row_number() OVER (PARTITION BY message_id ORDER BY exported_at) AS rn,
           count(*) OVER (PARTITION BY message_id) AS exports
    FROM mail_messages
)
WHERE rn = 1
