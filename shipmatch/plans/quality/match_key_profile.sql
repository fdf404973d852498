-- uses: key_column_values
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
       count(*) FILTER (NOT regexp_full_match(value, ' *') AND (value LIKE ' %' OR value LIKE '% ')) AS padded_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY copies DESC, value) AS top_value, max(copies) AS top_count
FROM (SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS copies FROM key_column_values)
GROUP BY ALL
