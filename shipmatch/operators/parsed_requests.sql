SELECT * EXCLUDE (answer), coalesce(json_type(answer) = 'OBJECT', false) AS is_object,
       CASE WHEN json_type(answer, '$.processStatusId') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN nullif(answer ->> '$.processStatusId', '') END AS process_status_id,
       process_status_id IS NOT NULL AS accepted
FROM (SELECT DISTINCT *, if(json_valid(body), body, NULL) AS answer FROM submit_responses)
