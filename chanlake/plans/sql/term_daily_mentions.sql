WITH
/*lake*/
hits AS (
    SELECT message_date::DATE AS date, channel_name,
           len(list_filter(regexp_extract_all(lower(message_text), '[a-z]{3,}'), lambda t: t = 'vitamin')) AS n
    FROM fct_messages WHERE message_text IS NOT NULL
)
SELECT date, sum(n)::BIGINT AS mentions, count(*)::BIGINT AS messages, count(DISTINCT channel_name)::BIGINT AS channels
FROM hits WHERE n > 0 GROUP BY date
