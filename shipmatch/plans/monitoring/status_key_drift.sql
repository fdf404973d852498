-- uses: answer_members
SELECT shop_key, field_name,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(value)) END AS json_type,
       count(*) AS lookup_count, min(asked_at) AS first_seen_at, max(asked_at) AS last_seen_at,
       count(*) / any_value(total) AS share
FROM answer_members JOIN (SELECT shop_key, count(*) AS total FROM successful_lookups GROUP BY ALL) USING (shop_key)
GROUP BY ALL
