-- The app store after loading the mapping file: catalog ids take the catalog name, other ids keep theirs.
WITH dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS app_name
  FROM (SELECT string_split(line, chr(9)) AS f, line_no FROM app_catalog)
  WHERE len(f) >= 5
  GROUP BY 1
)
SELECT appid, app_name FROM dict
UNION ALL
SELECT appid, app_name FROM app_store WHERE appid NOT IN (SELECT appid FROM dict)
