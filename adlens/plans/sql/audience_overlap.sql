-- Pairs of apps that at least 0.5 % of all users have in common, counted exactly.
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
),
used AS (SELECT DISTINCT appid, user_id FROM ev WHERE appid <> '' AND user_id IS NOT NULL),
apps AS (SELECT appid, count(*) AS users FROM used GROUP BY appid),
pairs AS (SELECT a.appid AS app_a, b.appid AS app_b, count(*) AS shared_users
          FROM used AS a JOIN used AS b ON b.user_id = a.user_id AND a.appid < b.appid GROUP BY ALL)
SELECT app_a, app_b, shared_users, a.users AS users_a, b.users AS users_b
FROM pairs JOIN apps AS a ON a.appid = app_a JOIN apps AS b ON b.appid = app_b
WHERE shared_users >= 0.005 * (SELECT count(DISTINCT user_id) FROM used)
