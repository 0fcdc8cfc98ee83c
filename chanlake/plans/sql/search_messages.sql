WITH
/*lake*/
out AS (
    SELECT message_id, channel_name, message_text, message_date, views, forwards, has_image
    FROM fct_messages
    WHERE message_text IS NOT NULL AND lower(message_text) LIKE lower('%item_code%') ESCAPE '\'
)
SELECT * FROM out ORDER BY message_date DESC, channel_name ASC, message_id ASC LIMIT 20
