-- Ids the mapping file names in more than one way, with the winning (latest) name.
WITH parsed AS (
  SELECT f[5] AS appid, f[2] AS app_name, line_no
  FROM (SELECT string_split(line, chr(9)) AS f, line_no FROM app_catalog)
  WHERE len(f) >= 5
)
SELECT appid, list_sort(list_distinct(list(app_name))) AS names,
       CAST(count(*) AS BIGINT) AS lines, arg_max(app_name, line_no) AS winner
FROM parsed
GROUP BY appid
HAVING count(DISTINCT app_name) >= 2
