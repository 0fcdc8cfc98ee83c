WITH
/*lake*/
valid AS (
    SELECT * FROM lake_records
    WHERE is_object AND NOT bad AND message_id IS NOT NULL AND channel_name IS NOT NULL
)
SELECT message_id, channel_name, count(*)::BIGINT AS landings, count(DISTINCT source_file)::BIGINT AS files,
       count(DISTINCT message_text)::BIGINT AS text_versions, min(views) AS min_views, max(views) AS max_views,
       min(source_file) AS first_file, max(source_file) AS last_file
FROM valid GROUP BY message_id, channel_name HAVING count(*) >= 2
