-- In-box coordinate pairs without any status-200 answer: never called, or only failed calls.
WITH points AS (
  SELECT *, CASE WHEN regexp_full_match(lat, '[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))[\x00-\x20]*')
              THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END AS lat_v, CASE WHEN regexp_full_match(long, '[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))[\x00-\x20]*')
              THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END AS lon_v FROM ad_log
),
pairs AS (SELECT lat, long, CAST(count(*) AS BIGINT) AS events FROM points WHERE lat_v IS NOT NULL AND lon_v IS NOT NULL AND NOT isnan(lat_v) AND NOT isnan(lon_v)
    AND lat_v > 3 AND lat_v < 54 AND lon_v > 73 AND lon_v < 136 GROUP BY 1, 2),
calls AS (SELECT lat, long, count(*) AS n, count(*) FILTER (WHERE http_status = 200) AS ok FROM geo_responses GROUP BY 1, 2)
SELECT p.lat, p.long, CASE WHEN c.n IS NULL THEN 'never_called' ELSE 'failed_only' END AS state, p.events
FROM pairs AS p LEFT JOIN calls AS c ON c.lat = p.lat AND c.long = p.long
WHERE c.n IS NULL OR c.ok = 0
