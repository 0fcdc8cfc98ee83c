WITH
/*lake*/
/*detections*/
pairs AS (
    SELECT DISTINCT d.message_id, d.channel_name, d.image_category, f.views, f.forwards
    FROM detection_rows d JOIN fct_messages f ON f.message_id = d.message_id AND f.channel_name = d.channel_name
    WHERE d.detected_class IS NOT NULL
)
SELECT image_category, count(*)::BIGINT AS messages, avg(views)::DOUBLE AS avg_views, avg(forwards)::DOUBLE AS avg_forwards
FROM pairs GROUP BY image_category
