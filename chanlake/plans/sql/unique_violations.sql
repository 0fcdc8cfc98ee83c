WITH
/*lake*/
out AS (
    SELECT 'dim_channels.channel_key' AS check_name, channel_key::VARCHAR AS value, count(*)::BIGINT AS occurrences
    FROM dim_channels WHERE channel_key IS NOT NULL GROUP BY channel_key HAVING count(*) > 1
    UNION ALL SELECT 'dim_channels.channel_name', channel_name, count(*)::BIGINT
    FROM dim_channels WHERE channel_name IS NOT NULL GROUP BY channel_name HAVING count(*) > 1
    UNION ALL SELECT 'dim_dates.date_key', date_key::VARCHAR, count(*)::BIGINT
    FROM dim_dates WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1
    UNION ALL SELECT 'dim_dates.full_date', full_date::VARCHAR, count(*)::BIGINT
    FROM dim_dates WHERE full_date IS NOT NULL GROUP BY full_date HAVING count(*) > 1
    UNION ALL SELECT 'raw_messages.key', message_id::VARCHAR || '|' || channel_name, count(*)::BIGINT
    FROM raw_messages WHERE message_id IS NOT NULL AND channel_name IS NOT NULL
    GROUP BY message_id, channel_name HAVING count(*) > 1
)
SELECT * FROM out
