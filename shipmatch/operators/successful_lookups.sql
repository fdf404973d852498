SELECT * EXCLUDE (body), answer ->> '$.entityId' AS entity_id, answer ->> '$.status' AS status,
       answer ->> '$.errorMessage' AS error_message
FROM (SELECT DISTINCT *, if(json_valid(body), body, NULL) AS answer FROM status_responses)
WHERE http_status BETWEEN 200 AND 299 AND json_type(answer) = 'OBJECT'
