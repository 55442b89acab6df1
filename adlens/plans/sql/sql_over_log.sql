-- The default query over the log view: events per province and city as logged.
SELECT provincename, cityname, count(*) AS ct FROM ad_log GROUP BY provincename, cityname
