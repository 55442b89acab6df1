-- Events per province and city.
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
       CAST(count(*) AS BIGINT) AS ct
FROM ad_log
GROUP BY 1, 2
