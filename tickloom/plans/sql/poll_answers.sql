-- Each poll with its body as JSON, or null if that is not a well-formed object.
SELECT * EXCLUDE (body),
       CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END
           AS answer
FROM news_polls
