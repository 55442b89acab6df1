-- Apps that neither the store nor the mapping file names, with the name that most of their events carry.
WITH dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS app_name
  FROM (SELECT string_split(line, chr(9)) AS f, line_no FROM app_catalog)
  WHERE len(f) >= 5
  GROUP BY 1
), known AS (
  SELECT appid FROM (SELECT appid, app_name FROM dict UNION ALL SELECT appid, app_name FROM app_store)
  WHERE NOT regexp_matches(coalesce(app_name, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$')
), named AS (
  SELECT appid, appname AS app_name, count(*) AS events
  FROM ad_log
  WHERE appid <> ''
    AND NOT regexp_matches(coalesce(appname, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$')
  GROUP BY 1, 2
)
SELECT appid, app_name, CAST(events AS BIGINT) AS events
FROM named
WHERE NOT EXISTS (SELECT 1 FROM known WHERE known.appid = named.appid)
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY events DESC, app_name) = 1
