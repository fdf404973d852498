SELECT shop_key, trim(fields[3], ' ') AS shop_pattern, trim(fields[4], ' ') AS winkel_letter
FROM (SELECT shop_key, string_split(settings, ',') AS fields FROM shops)
WHERE len(fields) = 4 AND shop_key <> ''
  AND shop_key IN (SELECT trim(unnest(string_split(lower(winkels), ',')), ' ') FROM shop_list)
