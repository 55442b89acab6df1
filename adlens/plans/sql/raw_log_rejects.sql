-- Per raw file: lines with fewer than 85 comma-separated fields.
SELECT source_file,
       CAST(count(*) FILTER (WHERE n < 85) AS BIGINT) AS rejected_lines,
       CAST(count(*) AS BIGINT) AS total_lines,
       min(line_no) FILTER (WHERE n < 85) AS first_rejected_line
FROM (SELECT source_file, line_no, len(string_split(value, ',')) AS n FROM log_lines)
GROUP BY 1
HAVING count(*) FILTER (WHERE n < 85) > 0
