-- Records linked by shared names merged into groups labelled by their least name; tag weights summed.
WITH RECURSIVE rec AS (
WITH tok AS (SELECT line_no, string_split(value, chr(9)) AS t FROM merge_lines)
  SELECT line_no,
         list_filter(t, lambda x: NOT contains(x, ':') AND x <> '') AS names,
         list_transform(
           list_filter(t, lambda x: contains(x, ':') AND split_part(x, ':', 1) <> ''
                            AND regexp_full_match(substr(x, strpos(x, ':') + 1), '[+-]?[0-9]+')
                            AND TRY_CAST(substr(x, strpos(x, ':') + 1) AS INTEGER) IS NOT NULL),
           lambda x: {'tag': split_part(x, ':', 1), 'weight': CAST(substr(x, strpos(x, ':') + 1) AS BIGINT)}) AS tags
  FROM tok
),
named AS (SELECT line_no, names, tags, names[1] AS first FROM rec WHERE len(names) > 0),
edges AS (SELECT DISTINCT first AS a, unnest(names) AS b FROM named),
sym AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
walk(id, label) AS (SELECT a, a FROM sym UNION SELECT s.b, w.label FROM walk AS w JOIN sym AS s ON s.a = w.id),
groups AS (SELECT id, min(label) AS group_label FROM walk GROUP BY id),
tag_sums AS (
  SELECT g.group_label, t.tag, CAST(sum(t.weight) AS BIGINT) AS weight
  FROM (SELECT first, unnest(tags) AS tw FROM named) AS x
  CROSS JOIN LATERAL (SELECT x.tw.tag AS tag, x.tw.weight AS weight) AS t
  JOIN groups AS g ON g.id = x.first
  GROUP BY 1, 2
)
SELECT g.group_label, list_sort(list(g.id)) AS names,
       coalesce((SELECT map_from_entries(list({'key': s.tag, 'value': s.weight}))
                 FROM tag_sums AS s WHERE s.group_label = g.group_label), MAP {}) AS tags
FROM groups AS g
GROUP BY g.group_label
