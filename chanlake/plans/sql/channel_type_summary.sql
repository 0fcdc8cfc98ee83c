WITH
/*lake*/
out AS (
    SELECT c.channel_type, count(DISTINCT f.channel_name)::BIGINT AS channels, count(*)::BIGINT AS messages,
           sum(f.views)::BIGINT AS total_views, count(*) FILTER (WHERE f.has_image)::BIGINT AS messages_with_images,
           100.0 * count(*) FILTER (WHERE f.has_image) / count(*) AS image_rate_pct
    FROM fct_messages f JOIN dim_channels c ON c.channel_key = f.channel_key
    GROUP BY c.channel_type
)
SELECT * FROM out ORDER BY messages DESC, channel_type
