WITH
/*lake*/
out AS (
    SELECT message_id, channel_name, message_date, message_text, has_media, image_path, views, forwards, source_file,
           source_pos, written_at AS landed_at
    FROM accepted_records
    WHERE message_id IS NOT NULL AND channel_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message_id, channel_name
                               ORDER BY written_at DESC, source_file DESC, source_pos DESC) = 1
)
SELECT * FROM out
