-- uses: answer_members
SELECT lookup_id, field_name, shop_key, value ->> '$' AS field_value FROM answer_members
