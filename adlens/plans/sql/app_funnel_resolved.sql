-- Funnel per app name; a blank name takes the app store's name for its id (NULL on a miss).
SELECT CASE WHEN regexp_matches(coalesce(l.appname, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$') THEN s.app_name ELSE l.appname END AS appname,
       CAST(count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) BETWEEN 1 AND 3) AS BIGINT) AS raw_requests,
       CAST(count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) BETWEEN 2 AND 3) AS BIGINT) AS valid_requests,
       CAST(count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) = 3) AS BIGINT) AS ad_requests,
       CAST(count(*) FILTER (WHERE coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1
                                AND coalesce(isbid, 0) = 1 AND coalesce(adorderid, 0) <> 0) AS BIGINT) AS bids
FROM ad_log AS l
LEFT JOIN app_store AS s ON s.appid = l.appid
WHERE coalesce(l.appid, '') <> '' OR coalesce(l.appname, '') <> ''
GROUP BY 1
