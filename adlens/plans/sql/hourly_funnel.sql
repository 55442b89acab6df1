-- Funnel and event count per claimed request hour (NULL for malformed times).
SELECT CASE WHEN regexp_full_match(requestdate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN substr(requestdate, 1, 13) END AS hour,
       CAST(count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) BETWEEN 1 AND 3) AS BIGINT) AS raw_requests,
       CAST(count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) BETWEEN 2 AND 3) AS BIGINT) AS valid_requests,
       CAST(count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) = 3) AS BIGINT) AS ad_requests,
       CAST(count(*) FILTER (WHERE coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1
                                AND coalesce(isbid, 0) = 1 AND coalesce(adorderid, 0) <> 0) AS BIGINT) AS bids,
       CAST(count(*) AS BIGINT) AS events
FROM ad_log
GROUP BY 1
