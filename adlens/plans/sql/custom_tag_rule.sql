-- User profiles with the default custom family added: TD + part of day of the request time.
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
  SELECT user_id, 'LC' || CAST(adspacetype AS VARCHAR) AS tag FROM ev WHERE coalesce(adspacetype, 0) > 0
  UNION ALL
  SELECT user_id, 'LN' || adspacetypename FROM ev WHERE NOT regexp_matches(coalesce(adspacetypename, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$')
)
SELECT user_id, tag, CAST(count(*) AS BIGINT) AS weight FROM t GROUP BY 1, 2
  )
  UNION ALL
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
)
SELECT user_id, 'CN' || CAST(adplatformproviderid AS VARCHAR) AS tag, CAST(count(*) AS BIGINT) AS weight
FROM ev WHERE coalesce(adplatformproviderid, 0) > 0
GROUP BY 1, 2
  )
  UNION ALL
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
dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS app_name
  FROM (SELECT string_split(line, chr(9)) AS f, line_no FROM app_catalog)
  WHERE len(f) >= 5
  GROUP BY 1
)
SELECT user_id, 'APP' || d.app_name AS tag, CAST(count(*) AS BIGINT) AS weight
FROM ev JOIN dict AS d ON d.appid = ev.appid
WHERE regexp_matches(coalesce(ev.appname, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$')
GROUP BY 1, 2
  )
  UNION ALL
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
  UNION ALL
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
  SELECT user_id, 'ZP' || provincename AS tag FROM ev WHERE NOT regexp_matches(coalesce(provincename, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$')
  UNION ALL
  SELECT user_id, 'ZC' || cityname FROM ev WHERE NOT regexp_matches(coalesce(cityname, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$')
)
SELECT user_id, tag, CAST(count(*) AS BIGINT) AS weight FROM t GROUP BY 1, 2
  )
  UNION ALL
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
tokens AS (
  SELECT user_id, unnest(list_distinct(string_split(keywords, '|'))) AS token
  FROM ev WHERE keywords IS NOT NULL
),
sized AS (
  SELECT user_id, token,
         regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed
  FROM tokens
)
SELECT user_id, 'K' || token AS tag, CAST(count(*) AS BIGINT) AS weight
FROM sized
WHERE length(trimmed) + length(regexp_replace(trimmed, '[^\x{10000}-\x{10FFFF}]', '', 'g')) BETWEEN 3 AND 8
  AND token NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
GROUP BY 1, 2
  )
  UNION ALL
  SELECT user_id, tag, weight FROM (
WITH points AS (
  SELECT *, ids[1] AS user_id, CASE WHEN regexp_full_match(lat, '[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))[\x00-\x20]*')
              THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END AS lat_v, CASE WHEN regexp_full_match(long, '[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))[\x00-\x20]*')
              THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END AS lon_v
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
axes AS (SELECT *, least(greatest(CAST(floor((lon_v + 180.0) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575) AS gx,
         least(greatest(CAST(floor((lat_v + 90.0) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575) AS gy FROM points WHERE lat_v IS NOT NULL AND lon_v IS NOT NULL AND NOT isnan(lat_v) AND NOT isnan(lon_v)
    AND lat_v > 3 AND lat_v < 54 AND lon_v > 73 AND lon_v < 136),
coded AS (SELECT *, list_sum(list_transform(range(20), lambda j: (((gx >> (19 - j)) & 1) << (39 - 2 * j))
                                             | (((gy >> (19 - j)) & 1) << (38 - 2 * j)))) AS code FROM axes),
cells AS (SELECT *, array_to_string(list_transform(range(8), lambda i: substr('0123456789bcdefghjkmnpqrstuvwxyz',
         CAST((code >> (35 - 5 * i)) & 31 AS INTEGER) + 1, 1)), '') AS geohash FROM coded),
dict AS (
  SELECT geohash, list_distinct(CASE WHEN regexp_replace(business, ',+$', '') = '' THEN []
                                      ELSE string_split(regexp_replace(business, ',+$', ''), ',') END) AS names
  FROM district_cells WHERE NOT regexp_matches(coalesce(business, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$')
)
SELECT user_id, 'BS' || name AS tag, CAST(count(*) AS BIGINT) AS weight
FROM (SELECT c.user_id, unnest(d.names) AS name FROM cells AS c JOIN dict AS d USING (geohash))
GROUP BY 1, 2
  )
  UNION ALL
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
)
SELECT DISTINCT user_id, alias AS tag, CAST(0 AS BIGINT) AS weight
FROM (SELECT user_id, unnest(ids[2:]) AS alias FROM ev)
  )
  UNION ALL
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
hours AS (
  SELECT user_id, CASE WHEN regexp_full_match(requestdate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                        THEN CAST(substr(requestdate, 12, 2) AS INTEGER) END AS h
  FROM ev
)
SELECT user_id, 'TD' || CASE WHEN h < 6 THEN 'night' WHEN h < 12 THEN 'morning' WHEN h < 18 THEN 'afternoon' ELSE 'evening' END AS tag,
       CAST(count(*) AS BIGINT) AS weight
FROM hours WHERE h IS NOT NULL AND h < 24
GROUP BY 1, 2
  )
