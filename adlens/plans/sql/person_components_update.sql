-- Each device ID's person over the events before the last day and over all events.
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
),
links AS (
  SELECT false AS before, user_id AS a, unnest(ids) AS b FROM ev
  UNION SELECT true, user_id, unnest(ids) FROM ev WHERE requestdate < '2026-03-07'
),
sym AS (SELECT before, a, b FROM links UNION SELECT before, b, a FROM links),
walk(before, id, label) AS (
  SELECT before, a, a FROM sym
  UNION
  SELECT s.before, s.b, w.label FROM walk AS w JOIN sym AS s ON s.a = w.id AND s.before = w.before
)
SELECT id, min(label) FILTER (WHERE before) AS previous_person_id, min(label) FILTER (WHERE NOT before) AS person_id
FROM walk GROUP BY id
