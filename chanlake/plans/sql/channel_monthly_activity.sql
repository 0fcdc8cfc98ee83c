WITH
/*lake*/
out AS (
    SELECT f.channel_name, d.year, d.month, count(*)::BIGINT AS messages, sum(f.views)::BIGINT AS total_views,
           sum(f.forwards)::BIGINT AS total_forwards, count(*) FILTER (WHERE f.has_image)::BIGINT AS messages_with_images
    FROM fct_messages f JOIN dim_dates d ON d.date_key = f.date_key
    GROUP BY f.channel_name, d.year, d.month
)
SELECT * FROM out
