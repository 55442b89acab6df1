-- Funnel per app name exactly as logged, over events naming an app id or app name.
SELECT coalesce(appname, '') AS appname,
       CAST(count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) BETWEEN 1 AND 3) AS BIGINT) AS raw_requests,
       CAST(count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) BETWEEN 2 AND 3) AS BIGINT) AS valid_requests,
       CAST(count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) = 3) AS BIGINT) AS ad_requests,
       CAST(count(*) FILTER (WHERE coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1
                                AND coalesce(isbid, 0) = 1 AND coalesce(adorderid, 0) <> 0) AS BIGINT) AS bids
FROM ad_log
WHERE coalesce(appid, '') <> '' OR coalesce(appname, '') <> ''
GROUP BY 1
