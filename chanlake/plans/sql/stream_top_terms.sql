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
terms AS (
    SELECT unnest(regexp_extract_all(lower(message_text), '[a-z]{3,}')) AS term
    FROM stream_staged WHERE message_text IS NOT NULL
),
counts AS (
    SELECT term, count(*)::BIGINT AS mention_count FROM terms WHERE term NOT IN ('the', 'a', 'an', 'is', 'are', 'was', 'were', 'to', 'for', 'of', 'in', 'on', 'at', 'and', 'or', 'with', 'this', 'that', 'it', 'as', 'by', 'from', 'be', 'we', 'you', 'your', 'our', 'us', 'have', 'has', 'will', 'available', 'price', 'etb', 'call', 'now', 'new', 'please', 'contact', 'more', 'info', 'information', 'order', 'free', 'delivery') GROUP BY term
)
SELECT term, mention_count FROM counts ORDER BY mention_count DESC, term ASC LIMIT 10
