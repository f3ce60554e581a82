-- Directory rows with problems, with their sorted problem codes.
WITH d AS (
  SELECT correo, label_empresa,
         count(*) OVER (PARTITION BY correo, label_empresa) AS copies,
         count(DISTINCT CASE WHEN coalesce(label_empresa, '') <> '' THEN label_empresa END)
           OVER (PARTITION BY correo) AS labels
  FROM sender_directory
), coded AS (
  SELECT correo, label_empresa, list_sort(list_filter([
    CASE WHEN coalesce(correo, '') = '' THEN 'missing_email' END,
    CASE WHEN coalesce(label_empresa, '') = '' THEN 'missing_company' END,
    CASE WHEN regexp_matches(correo, '^\s|\s$') THEN 'padded' END,
    CASE WHEN correo <> lower(correo) THEN 'not_lower' END,
    CASE WHEN copies > 1 THEN 'repeated' END,
    CASE WHEN coalesce(correo, '') <> '' AND labels >= 2 THEN 'multi_company' END
  ], lambda x: x IS NOT NULL)) AS problems
  FROM d
)
SELECT * FROM coded WHERE len(problems) > 0
