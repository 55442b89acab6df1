-- Each logged event once; rows without a valid time all stay.
WITH dated AS (
  SELECT *, regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND TRY_CAST(requestdate AS TIMESTAMP) IS NOT NULL AS dated FROM ad_log
)
SELECT sessionid, requestdate, requestmode, appid FROM (SELECT DISTINCT * FROM dated WHERE dated)
UNION ALL
SELECT sessionid, requestdate, requestmode, appid FROM dated WHERE dated IS NOT TRUE
