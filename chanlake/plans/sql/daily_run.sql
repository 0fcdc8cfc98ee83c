WITH
/*lake*/
/*detections*/
fid AS (
    SELECT d.message_id, f.channel_key, d.detected_class, d.confidence_score::DECIMAL(6, 4) AS confidence_score,
           d.image_category
    FROM detection_rows d
    LEFT JOIN fct_messages f ON f.message_id = d.message_id AND f.channel_name = d.channel_name
    WHERE d.detected_class IS NOT NULL
),
checks(table_name, column_name, test, failures) AS (
    SELECT 'staged_messages', 'message_id', 'not_null', (SELECT count(*) FROM staged WHERE message_id IS NULL)
    UNION ALL SELECT 'staged_messages', 'channel_name', 'not_null', (SELECT count(*) FROM staged WHERE channel_name IS NULL)
    UNION ALL SELECT 'staged_messages', 'message_date', 'not_null', (SELECT count(*) FROM staged WHERE message_date IS NULL)
    UNION ALL SELECT 'staged_messages', 'message_date', 'no_future_dates',
        (SELECT count(*) FROM staged WHERE message_date > TIMESTAMP '2026-01-01 00:00:00')
    UNION ALL SELECT 'staged_messages', 'views', 'negative_views', (SELECT count(*) FROM staged WHERE views < 0)
    UNION ALL SELECT 'dim_channels', 'channel_key', 'not_null', (SELECT count(*) FROM dim_channels WHERE channel_key IS NULL)
    UNION ALL SELECT 'dim_channels', 'channel_name', 'not_null', (SELECT count(*) FROM dim_channels WHERE channel_name IS NULL)
    UNION ALL SELECT 'dim_channels', 'channel_type', 'not_null', (SELECT count(*) FROM dim_channels WHERE channel_type IS NULL)
    UNION ALL SELECT 'dim_channels', 'channel_key', 'unique',
        (SELECT count(*) FROM (SELECT channel_key FROM dim_channels WHERE channel_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_channels', 'channel_name', 'unique',
        (SELECT count(*) FROM (SELECT channel_name FROM dim_channels WHERE channel_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_channels', 'channel_type', 'accepted_values',
        (SELECT count(DISTINCT channel_type) FROM dim_channels
         WHERE channel_type NOT IN ('Pharmaceutical', 'Cosmetics', 'Medical'))
    UNION ALL SELECT 'dim_dates', 'date_key', 'not_null', (SELECT count(*) FROM dim_dates WHERE date_key IS NULL)
    UNION ALL SELECT 'dim_dates', 'full_date', 'not_null', (SELECT count(*) FROM dim_dates WHERE full_date IS NULL)
    UNION ALL SELECT 'dim_dates', 'date_key', 'unique',
        (SELECT count(*) FROM (SELECT date_key FROM dim_dates WHERE date_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_dates', 'full_date', 'unique',
        (SELECT count(*) FROM (SELECT full_date FROM dim_dates WHERE full_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'fct_messages', 'message_id', 'not_null', (SELECT count(*) FROM fct_messages WHERE message_id IS NULL)
    UNION ALL SELECT 'fct_messages', 'channel_key', 'not_null', (SELECT count(*) FROM fct_messages WHERE channel_key IS NULL)
    UNION ALL SELECT 'fct_messages', 'date_key', 'not_null', (SELECT count(*) FROM fct_messages WHERE date_key IS NULL)
    UNION ALL SELECT 'fct_messages', 'message_date', 'not_null', (SELECT count(*) FROM fct_messages WHERE message_date IS NULL)
    UNION ALL SELECT 'fct_messages', 'channel_key', 'relationships',
        (SELECT count(*) FROM fct_messages f WHERE channel_key IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM dim_channels c WHERE c.channel_key = f.channel_key))
    UNION ALL SELECT 'fct_messages', 'date_key', 'relationships',
        (SELECT count(*) FROM fct_messages f WHERE date_key IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM dim_dates d WHERE d.date_key = f.date_key))
    UNION ALL SELECT 'fct_image_detections', 'message_id', 'not_null', (SELECT count(*) FROM fid WHERE message_id IS NULL)
    UNION ALL SELECT 'fct_image_detections', 'detected_class', 'not_null', (SELECT count(*) FROM fid WHERE detected_class IS NULL)
    UNION ALL SELECT 'fct_image_detections', 'confidence_score', 'not_null', (SELECT count(*) FROM fid WHERE confidence_score IS NULL)
    UNION ALL SELECT 'fct_image_detections', 'image_category', 'not_null', (SELECT count(*) FROM fid WHERE image_category IS NULL)
    UNION ALL SELECT 'fct_image_detections', 'image_category', 'accepted_values',
        (SELECT count(DISTINCT image_category) FROM fid
         WHERE image_category NOT IN ('promotional', 'product_display', 'lifestyle', 'other'))
)
SELECT table_name, column_name, test, failures::BIGINT AS failures, failures = 0 AS passed FROM checks
