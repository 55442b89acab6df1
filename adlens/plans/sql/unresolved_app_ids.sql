-- Ids of events without an app name that the mapping file cannot name.
WITH dict AS (
  SELECT DISTINCT f[5] AS appid
  FROM (SELECT string_split(line, chr(9)) AS f FROM app_catalog)
  WHERE len(f) >= 5
)
SELECT coalesce(l.appid, '') AS appid, CAST(count(*) AS BIGINT) AS events
FROM ad_log AS l
WHERE regexp_matches(coalesce(l.appname, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$')
  AND coalesce(l.appid, '') NOT IN (SELECT appid FROM dict)
GROUP BY 1
