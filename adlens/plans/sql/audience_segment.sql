-- Users whose profile carries the Wi-Fi tag D00020001 at least 3 times.
SELECT user_id, weight
FROM (
  SELECT user_id, tag, weight FROM (
WITH ev AS (
  SELECT *, ids[1] AS user_id
  FROM (SELECT *, list_filter([CASE WHEN coalesce(imei, '') <> '' THEN 'IM:' || upper(imei) END,
      CASE WHEN coalesce(idfa, '') <> '' THEN 'DF:' || upper(idfa) END,
      CASE WHEN coalesce(mac, '') <> '' THEN 'MC:' || upper(mac) END,
      CASE WHEN coalesce(androidid, '') <> '' THEN 'AD:' || upper(androidid) END,
      CASE WHEN coalesce(openudid, '') <> '' THEN 'OD:' || upper(openudid) END,
      CASE WHEN coalesce(imeimd5, '') <> '' THEN 'IMM:' || upper(imeimd5) END,
      CASE WHEN coalesce(idfamd5, '') <> '' THEN 'DFM:' || upper(idfamd5) END,
      CASE WHEN coalesce(macmd5, '') <> '' THEN 'MCM:' || upper(macmd5) END,
      CASE WHEN coalesce(androididmd5, '') <> '' THEN 'ADM:' || upper(androididmd5) END,
      CASE WHEN coalesce(openudidmd5, '') <> '' THEN 'ODM:' || upper(openudidmd5) END,
      CASE WHEN coalesce(imeisha1, '') <> '' THEN 'IMS:' || upper(imeisha1) END,
      CASE WHEN coalesce(idfasha1, '') <> '' THEN 'DFS:' || upper(idfasha1) END,
      CASE WHEN coalesce(macsha1, '') <> '' THEN 'MCS:' || upper(macsha1) END,
      CASE WHEN coalesce(androididsha1, '') <> '' THEN 'ADS:' || upper(androididsha1) END,
      CASE WHEN coalesce(openudidsha1, '') <> '' THEN 'ODS:' || upper(openudidsha1) END], lambda x: x IS NOT NULL) AS ids FROM ad_log)
  WHERE len(ids) > 0
),
t AS (
  SELECT user_id, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003'
                  ELSE 'D00010004' END AS tag FROM ev
  UNION ALL
  SELECT user_id, CASE upper(networkmannername) WHEN 'WIFI' THEN 'D00020001' WHEN '4G' THEN 'D00020002'
                  WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END FROM ev
  UNION ALL
  SELECT user_id, CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002'
                  WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END FROM ev
  UNION ALL
  SELECT user_id, 'DN' || device FROM ev WHERE NOT regexp_matches(coalesce(device, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$')
)
SELECT user_id, tag, CAST(count(*) AS BIGINT) AS weight FROM t GROUP BY 1, 2
  )
)
WHERE tag = 'D00020001' AND weight >= 3
