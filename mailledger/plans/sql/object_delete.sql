-- The store without objects whose key equals a requested key exactly.
SELECT object_key, content, size, last_modified, etag
FROM bucket_objects
WHERE object_key NOT IN (SELECT object_key FROM delete_requests)
