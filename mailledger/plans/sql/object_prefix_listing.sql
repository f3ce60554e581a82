-- Objects per season and company folder of keys with exactly five segments.
WITH parts AS (
  SELECT string_split(object_key, '/') AS seg, size, last_modified FROM bucket_objects
)
SELECT seg[2] AS season, seg[4] AS company, count(*) AS objects, sum(size) AS bytes,
       bool_or(seg[5] = 'fechas_envio.txt') AS has_ledger, max(last_modified) AS last_modified
FROM parts
WHERE len(seg) = 5 AND seg[1] = 'regionNorteCentro' AND seg[3] = 'DescargaCorreos'
GROUP BY ALL
