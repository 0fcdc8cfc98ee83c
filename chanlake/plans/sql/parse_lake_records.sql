WITH
/*lake*/
out AS (
    SELECT source_file, source_pos,
           CASE WHEN is_object AND NOT bad THEN message_id END AS message_id,
           CASE WHEN is_object AND NOT bad THEN channel_name END AS channel_name,
           CASE WHEN is_object AND NOT bad THEN message_date END AS message_date,
           CASE WHEN is_object AND NOT bad THEN message_text END AS message_text,
           CASE WHEN is_object AND NOT bad THEN has_media END AS has_media,
           CASE WHEN is_object AND NOT bad THEN image_path END AS image_path,
           CASE WHEN is_object AND NOT bad THEN views END AS views,
           CASE WHEN is_object AND NOT bad THEN forwards END AS forwards,
           is_object AND NOT bad AS is_valid
    FROM lake_records
)
SELECT * FROM out
