-- Identity-merge lines parsed into names (non-empty tokens without ':') and valid tag:weight pairs.
WITH tok AS (SELECT line_no, string_split(value, chr(9)) AS t FROM merge_lines)
SELECT line_no,
       list_filter(t, lambda x: NOT contains(x, ':') AND x <> '') AS names,
       list_transform(
         list_filter(t, lambda x: contains(x, ':') AND split_part(x, ':', 1) <> ''
                          AND regexp_full_match(substr(x, strpos(x, ':') + 1), '[+-]?[0-9]+')
                          AND TRY_CAST(substr(x, strpos(x, ':') + 1) AS INTEGER) IS NOT NULL),
         lambda x: {'tag': split_part(x, ':', 1), 'weight': CAST(substr(x, strpos(x, ':') + 1) AS BIGINT)}) AS tags
FROM tok
