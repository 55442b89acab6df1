-- Valid requests (processnode >= 2), ad requests, bids and wins per province and city.
SELECT coalesce(provincename, '') AS provincename,
       coalesce(cityname, '') AS cityname,
       CAST(count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) >= 2) AS BIGINT) AS valid_requests,
       CAST(count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) = 3) AS BIGINT) AS ad_requests,
       CAST(count(*) FILTER (WHERE coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1
                                AND coalesce(isbid, 0) = 1 AND coalesce(adorderid, 0) <> 0) AS BIGINT) AS bids,
       CAST(count(*) FILTER (WHERE coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1
                                AND coalesce(iswin, 0) = 1) AS BIGINT) AS wins
FROM ad_log
GROUP BY 1, 2
