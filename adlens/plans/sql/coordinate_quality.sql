-- Events by coordinate state: missing, unreadable, outside the box, or inside.
WITH points AS (
  SELECT *, CASE WHEN regexp_full_match(lat, '[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))[\x00-\x20]*')
              THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END AS lat_v, CASE WHEN regexp_full_match(long, '[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))[\x00-\x20]*')
              THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END AS lon_v FROM ad_log
)
SELECT CASE WHEN regexp_matches(coalesce(lat, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$') OR regexp_matches(coalesce(long, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$') THEN 'missing'
            WHEN lat_v IS NULL OR lon_v IS NULL OR isnan(lat_v) OR isnan(lon_v) THEN 'unreadable'
            WHEN lat_v > 3 AND lat_v < 54 AND lon_v > 73 AND lon_v < 136 THEN 'inside'
            ELSE 'outside' END AS status,
       CAST(count(*) AS BIGINT) AS events
FROM points
GROUP BY 1
