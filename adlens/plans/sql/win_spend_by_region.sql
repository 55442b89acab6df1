-- Wins, win price and ad payment per province and city.
SELECT coalesce(provincename, '') AS provincename,
       coalesce(cityname, '') AS cityname,
       CAST(count(*) FILTER (WHERE w) AS BIGINT) AS wins,
       coalesce(sum(winprice) FILTER (WHERE w), 0.0) AS win_price,
       coalesce(sum(adpayment) FILTER (WHERE w), 0.0) AS ad_payment
FROM (SELECT *, coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1 AS w
      FROM ad_log)
GROUP BY 1, 2
