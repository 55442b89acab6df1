-- One record per person: its sorted IDs and its tags as a map from tag to weight.
WITH RECURSIVE ev AS (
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
edges AS (
  SELECT DISTINCT user_id AS a, unnest(ids) AS b FROM ev
),
sym AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
walk(id, label) AS (
  SELECT a, a FROM sym
  UNION
  SELECT s.b, w.label FROM walk AS w JOIN sym AS s ON s.a = w.id
),
persons AS (SELECT id, min(label) AS person_id FROM walk GROUP BY id),
tags AS (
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
),
ptags AS (
  SELECT p.person_id, t.tag, CAST(sum(t.weight) AS BIGINT) AS weight
  FROM tags AS t JOIN persons AS p ON p.id = t.user_id GROUP BY 1, 2
),
pmaps AS (
  SELECT person_id, map_from_entries(list({'key': tag, 'value': weight} ORDER BY tag)) AS tags
  FROM ptags GROUP BY 1
)
SELECT i.person_id, i.user_ids, coalesce(m.tags, MAP {}) AS tags
FROM (SELECT person_id, list_sort(list(id)) AS user_ids FROM persons GROUP BY 1) AS i
LEFT JOIN pmaps AS m USING (person_id)
