WITH
/*lake*/
out AS (
    SELECT channel_name, count(*)::BIGINT AS matches, min(message_date) AS first_match, max(message_date) AS last_match
    FROM fct_messages
    WHERE message_text IS NOT NULL AND lower(message_text) LIKE lower('%item_code%') ESCAPE '\'
    GROUP BY channel_name
)
SELECT * FROM out
