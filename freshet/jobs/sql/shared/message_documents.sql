SELECT *, CASE WHEN encode(text) = msg_value AND try(json_type(text)) = 'OBJECT' THEN text END AS body
FROM (SELECT *, decode(msg_value, 'replace') AS text FROM ticker_messages)
