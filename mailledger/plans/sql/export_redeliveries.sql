-- Messages exported more than once, and what changed between exports.
SELECT message_id,
       count(*) AS export_rows,
       count(DISTINCT exported_at) AS exports,
       count(DISTINCT coalesce(list_sort(list_distinct(labels))::VARCHAR, '<null>')) > 1 AS labels_changed,
       min(exported_at) AS first_export,
       max(exported_at) AS last_export,
       floor(epoch_us(max(exported_at) - arg_min({'r': received_at}, exported_at).r) / 86400000000)::INT AS delay_days
FROM mail_messages
GROUP BY message_id
HAVING count(*) >= 2
