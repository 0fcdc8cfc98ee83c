WITH
/*lake*/
flagged AS (
    SELECT source_file, source_pos, message_id, channel_name,
           list_filter([CASE WHEN message_id IS NULL THEN 'message_id_null' END,
                        CASE WHEN channel_name IS NULL THEN 'channel_name_null' END,
                        CASE WHEN message_date IS NULL THEN 'message_date_null' END,
                        CASE WHEN message_date > TIMESTAMP '2026-01-01 00:00:00' THEN 'future_date' END,
                        CASE WHEN views < 0 THEN 'negative_views' END,
                        CASE WHEN forwards < 0 THEN 'negative_forwards' END], lambda x: x IS NOT NULL) AS rules
    FROM raw_messages
)
SELECT * FROM flagged WHERE len(rules) > 0
