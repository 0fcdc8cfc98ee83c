WITH
/*lake*/
stream_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY message_id, channel_name ORDER BY written_at, source_file, source_pos) AS srn
    FROM accepted_records
),
stream_raw AS (
    SELECT * FROM stream_ranked WHERE message_id IS NULL OR channel_name IS NULL OR srn = 1
),
stream_staged AS (
    SELECT channel_name, message_date, NULLIF(trim(message_text, ' '), '') AS message_text,
           greatest(coalesce(views, 0), 0) AS views
    FROM stream_raw
    WHERE message_id IS NOT NULL AND channel_name IS NOT NULL AND message_date IS NOT NULL
      AND message_date <= TIMESTAMP '2026-01-01 00:00:00'
),
out AS (
    SELECT channel_name, strftime(message_date::DATE, '%Y-%m-%d') AS date, count(*)::BIGINT AS message_count,
           sum(views)::BIGINT AS total_views
    FROM stream_staged GROUP BY channel_name, message_date::DATE
)
SELECT * FROM out
