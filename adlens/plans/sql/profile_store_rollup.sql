-- Stored daily tag weights summed per user and tag over all days.
WITH pairs AS (
  SELECT user_id, day, unnest(string_split(tags, ',')) AS pair FROM profile_store
), parsed AS (
  SELECT user_id, day,
         regexp_extract(pair, '^(.*):([^:]*)$', 1) AS tag,
         regexp_extract(pair, '^(.*):([^:]*)$', 2) AS w
  FROM pairs
  WHERE contains(pair, ':')
)
SELECT user_id, tag, CAST(sum(CAST(w AS BIGINT)) AS BIGINT) AS weight, CAST(count(DISTINCT day) AS BIGINT) AS days
FROM parsed
WHERE regexp_full_match(w, '[+-]?[0-9]+') AND TRY_CAST(w AS BIGINT) IS NOT NULL
GROUP BY 1, 2
