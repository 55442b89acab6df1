-- Filled events and distinct upper-cased values of each device-ID column.
SELECT id_column, CAST(count(*) FILTER (WHERE coalesce(v, '') <> '') AS BIGINT) AS events,
       CAST(count(DISTINCT upper(v)) FILTER (WHERE coalesce(v, '') <> '') AS BIGINT) AS distinct_values
FROM (
  UNPIVOT (SELECT imei, idfa, mac, androidid, openudid, imeimd5, idfamd5, macmd5, androididmd5, openudidmd5,
                  imeisha1, idfasha1, macsha1, androididsha1, openudidsha1 FROM ad_log)
  ON imei, idfa, mac, androidid, openudid, imeimd5, idfamd5, macmd5, androididmd5, openudidmd5,
     imeisha1, idfasha1, macsha1, androididsha1, openudidsha1
  INTO NAME id_column VALUE v
)
GROUP BY 1
