SELECT post_id AS message_id, channel AS channel_name, posted_at AT TIME ZONE 'UTC' AS message_date, text AS message_text,
       photo IS NOT NULL AS has_media,
       CASE WHEN photo IS NOT NULL AND downloaded THEN 'data/raw/images/' || channel || '/' || post_id::VARCHAR || '.jpg' END AS image_path,
       views, forwards, fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM channel_posts
