-- Ids a catalog load would add or rename, and ids only the store holds.
WITH dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS app_name
  FROM (SELECT string_split(line, chr(9)) AS f, line_no FROM app_catalog)
  WHERE len(f) >= 5
  GROUP BY 1
)
SELECT coalesce(d.appid, s.appid) AS appid,
       CASE WHEN s.appid IS NULL THEN 'added' WHEN d.appid IS NULL THEN 'store_only' ELSE 'changed' END AS state,
       s.app_name AS old_name,
       d.app_name AS new_name
FROM dict AS d
FULL OUTER JOIN app_store AS s ON d.appid = s.appid
WHERE s.appid IS NULL OR d.appid IS NULL OR d.app_name <> s.app_name
