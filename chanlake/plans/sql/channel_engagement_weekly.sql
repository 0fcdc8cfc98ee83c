WITH
/*lake*/
out AS (
    SELECT channel_name, isoyear(message_date::DATE)::INTEGER AS iso_year, weekofyear(message_date::DATE)::INTEGER AS iso_week,
           count(*)::BIGINT AS messages, avg(views)::DOUBLE AS avg_views, avg(forwards)::DOUBLE AS avg_forwards
    FROM fct_messages
    GROUP BY ALL
)
SELECT * FROM out
