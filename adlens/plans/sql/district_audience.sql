-- Distinct primary device IDs and events per business-district name.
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
SELECT name AS business_name, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS events
FROM (SELECT c.user_id, unnest(d.names) AS name FROM cells AS c JOIN dict AS d USING (geohash))
GROUP BY 1
