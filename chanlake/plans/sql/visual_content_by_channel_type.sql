WITH
/*lake*/
/*detections*/
usage AS (
    SELECT channel_name, count(*)::BIGINT AS total_messages, count(*) FILTER (WHERE has_image)::BIGINT AS messages_with_images
    FROM fct_messages GROUP BY channel_name
),
pct AS (
    SELECT *, 100.0 * messages_with_images / total_messages AS x,
           (2000 * messages_with_images) % total_messages = 0
             AND ((2000 * messages_with_images) // total_messages) % 2 = 1 AS tie,
           ((2000 * messages_with_images) // total_messages)::DOUBLE AS m
    FROM usage
),
usage_pct AS (
    SELECT channel_name, total_messages, messages_with_images,
           CASE WHEN tie AND sign((16.0 * x - m) + 4.0 * x) <> 0 THEN (m + sign((16.0 * x - m) + 4.0 * x)) / 20.0
                ELSE round_even(x, 1) END AS image_rate_pct
    FROM pct
),
cat AS (
    SELECT channel_name, image_category, count(DISTINCT message_id)::BIGINT AS messages
    FROM detection_rows WHERE detected_class IS NOT NULL
    GROUP BY channel_name, image_category
),
report AS (
    SELECT u.*,
           coalesce((SELECT messages FROM cat WHERE cat.channel_name = u.channel_name AND image_category = 'promotional'), 0)::BIGINT AS promotional_count,
           coalesce((SELECT messages FROM cat WHERE cat.channel_name = u.channel_name AND image_category = 'product_display'), 0)::BIGINT AS product_display_count,
           coalesce((SELECT messages FROM cat WHERE cat.channel_name = u.channel_name AND image_category = 'lifestyle'), 0)::BIGINT AS lifestyle_count,
           coalesce((SELECT messages FROM cat WHERE cat.channel_name = u.channel_name AND image_category = 'other'), 0)::BIGINT AS other_count
    FROM usage_pct u
),
typed AS (
    SELECT c.channel_type, count(*)::BIGINT AS channels, sum(r.total_messages)::BIGINT AS total_messages,
           sum(r.messages_with_images)::BIGINT AS messages_with_images,
           sum(r.promotional_count)::BIGINT AS promotional_count, sum(r.product_display_count)::BIGINT AS product_display_count,
           sum(r.lifestyle_count)::BIGINT AS lifestyle_count, sum(r.other_count)::BIGINT AS other_count
    FROM report r JOIN dim_channels c ON c.channel_name = r.channel_name
    GROUP BY c.channel_type
),
tpct AS (
    SELECT *, 100.0 * messages_with_images / total_messages AS x,
           (2000 * messages_with_images) % total_messages = 0
             AND ((2000 * messages_with_images) // total_messages) % 2 = 1 AS tie,
           ((2000 * messages_with_images) // total_messages)::DOUBLE AS m
    FROM typed
)
SELECT channel_type, channels, total_messages, messages_with_images,
       CASE WHEN tie AND sign((16.0 * x - m) + 4.0 * x) <> 0 THEN (m + sign((16.0 * x - m) + 4.0 * x)) / 20.0
            ELSE round_even(x, 1) END AS image_rate_pct,
       promotional_count, product_display_count, lifestyle_count, other_count
FROM tpct
