-- Geohash cell -> greatest usable district text, from in-box log coordinates joined to stored answers.
WITH points AS (
  SELECT *, CASE WHEN regexp_full_match(lat, '[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))[\x00-\x20]*')
              THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END AS lat_v, CASE WHEN regexp_full_match(long, '[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))[\x00-\x20]*')
              THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END AS lon_v FROM ad_log
),
coords AS (SELECT DISTINCT lat, long, lat_v, lon_v FROM points WHERE lat_v IS NOT NULL AND lon_v IS NOT NULL AND NOT isnan(lat_v) AND NOT isnan(lon_v)
    AND lat_v > 3 AND lat_v < 54 AND lon_v > 73 AND lon_v < 136),
unwrapped AS (
  SELECT lat, long, http_status, body,
         CASE WHEN http_status = 200 AND starts_with(body, 'renderReverse&&renderReverse(') AND ends_with(body, ')')
              THEN substr(body, 30, length(body) - 30) END AS j
  FROM geo_responses
), parsed AS (
  SELECT *, CASE WHEN j IS NOT NULL AND json_valid(j) AND json_type(j) = 'OBJECT' THEN j END AS doc FROM unwrapped
), answers AS (
  SELECT lat, long,
         CASE WHEN NOT regexp_matches(coalesce(doc ->> '$.result.business', ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$') THEN doc ->> '$.result.business'
              ELSE doc ->> '$.pois[0].tag' END AS business
  FROM parsed
),
resolved AS (
  SELECT c.lat_v, c.lon_v, a.business FROM coords AS c JOIN answers AS a ON a.lat = c.lat AND a.long = c.long
  WHERE NOT regexp_matches(coalesce(a.business, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$')
),
axes AS (SELECT *, least(greatest(CAST(floor((lon_v + 180.0) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575) AS gx,
         least(greatest(CAST(floor((lat_v + 90.0) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575) AS gy FROM resolved),
coded AS (SELECT *, list_sum(list_transform(range(20), lambda j: (((gx >> (19 - j)) & 1) << (39 - 2 * j))
                                             | (((gy >> (19 - j)) & 1) << (38 - 2 * j)))) AS code FROM axes)
SELECT array_to_string(list_transform(range(8), lambda i: substr('0123456789bcdefghjkmnpqrstuvwxyz',
         CAST((code >> (35 - 5 * i)) & 31 AS INTEGER) + 1, 1)), '') AS geohash, max(business) AS business FROM coded GROUP BY 1
