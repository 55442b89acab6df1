-- The five apps with most events in each province.
SELECT provincename, appid, events, CAST(rank AS INTEGER) AS rank
FROM (
  SELECT provincename, appid, events,
         row_number() OVER (PARTITION BY provincename ORDER BY events DESC, appid ASC) AS rank
  FROM (SELECT coalesce(provincename, '') AS provincename, coalesce(appid, '') AS appid,
               CAST(count(*) AS BIGINT) AS events
        FROM ad_log GROUP BY 1, 2)
)
WHERE rank <= 5
