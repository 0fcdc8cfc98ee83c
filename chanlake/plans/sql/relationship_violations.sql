WITH
/*lake*/
/*detections*/
out AS (
    SELECT 'fct_messages.channel_key' AS check_name, f.channel_key::VARCHAR AS value, count(*)::BIGINT AS rows
    FROM fct_messages f WHERE f.channel_key IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM dim_channels c WHERE c.channel_key = f.channel_key)
    GROUP BY f.channel_key
    UNION ALL
    SELECT 'fct_messages.date_key', f.date_key::VARCHAR, count(*)::BIGINT
    FROM fct_messages f WHERE f.date_key IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM dim_dates d WHERE d.date_key = f.date_key)
    GROUP BY f.date_key
    UNION ALL
    SELECT 'fct_image_detections.message', d.message_id::VARCHAR || '|' || d.channel_name, count(*)::BIGINT
    FROM detection_rows d
    WHERE d.detected_class IS NOT NULL AND d.message_id IS NOT NULL AND d.channel_name IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM fct_messages f WHERE f.message_id = d.message_id AND f.channel_name = d.channel_name)
    GROUP BY d.message_id, d.channel_name
)
SELECT * FROM out
