-- App name per app id from the tab-separated mapping file; the latest line wins.
SELECT appid, arg_max(app_name, line_no) AS app_name
FROM (SELECT string_split(line, chr(9)) AS f, line_no FROM app_catalog)
CROSS JOIN LATERAL (SELECT f[5] AS appid, f[2] AS app_name)
WHERE len(f) >= 5
GROUP BY appid
