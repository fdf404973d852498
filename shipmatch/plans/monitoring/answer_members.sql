-- uses: successful_lookups
SELECT lookup_id, shop_key, asked_at, field_name, value
FROM (SELECT *, unnest(json_keys(answer)) AS field_name, unnest(answer -> '$.*') AS value,
             generate_subscripts(json_keys(answer), 1) AS place
      FROM successful_lookups)
QUALIFY row_number() OVER (PARTITION BY lookup_id, field_name ORDER BY place DESC) = 1
