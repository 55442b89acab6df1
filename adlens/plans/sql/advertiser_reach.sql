-- Displays, clicks and payment per advertiser, with the devices and persons its displays reached.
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
links AS (SELECT DISTINCT user_id AS a, unnest(ids) AS b FROM ev),
sym AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
walk(id, label) AS (
  SELECT a, a FROM sym
  UNION
  SELECT s.b, w.label FROM walk AS w JOIN sym AS s ON s.a = w.id
),
persons AS (SELECT id, min(label) AS person_id FROM walk GROUP BY id)
SELECT advertisersid, count(*) FILTER (WHERE requestmode = 2) AS displays, count(*) FILTER (WHERE requestmode = 3) AS clicks,
       coalesce(sum(adpayment) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0.0) AS ad_payment,
       count(*) FILTER (WHERE requestmode = 2 AND user_id IS NULL) AS displays_without_id,
       count(DISTINCT user_id) FILTER (WHERE requestmode = 2) AS user_ids,
       count(DISTINCT person_id) FILTER (WHERE requestmode = 2) AS persons
FROM ev LEFT JOIN persons ON persons.id = ev.user_id GROUP BY advertisersid
