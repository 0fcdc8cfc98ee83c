WITH
/*lake*/
/*detections*/
out AS (
    SELECT 'dim_channels' AS table_name, (SELECT count(*) FROM dim_channels)::BIGINT AS row_count
    UNION ALL SELECT 'dim_dates', (SELECT count(*) FROM dim_dates)::BIGINT
    UNION ALL SELECT 'fct_messages', (SELECT count(*) FROM fct_messages)::BIGINT
    UNION ALL SELECT 'fct_image_detections', (SELECT count(*) FROM detection_rows WHERE detected_class IS NOT NULL)::BIGINT
)
SELECT * FROM out
