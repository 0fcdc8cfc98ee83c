WITH
/*posts*/
raw_messages AS (
    SELECT *, TIMESTAMP '2026-01-01 00:00:00' AS loaded_at
    FROM landed_posts
    QUALIFY row_number() OVER (PARTITION BY message_id, channel_name ORDER BY scrape_date) = 1
),
/*staging*/
out AS (SELECT * FROM fct_messages)
SELECT * FROM out
