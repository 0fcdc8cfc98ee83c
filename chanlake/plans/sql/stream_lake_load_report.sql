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
ins AS (SELECT source_file, count(*) AS n FROM stream_raw GROUP BY source_file),
out AS (
    SELECT v.file_path, CASE WHEN v.reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
           CASE WHEN v.reason IS NULL THEN v.n_records ELSE 0 END::BIGINT AS records,
           coalesce(i.n, 0)::BIGINT AS inserted,
           (CASE WHEN v.reason IS NULL THEN v.n_records ELSE 0 END - coalesce(i.n, 0))::BIGINT AS skipped
    FROM lake_verdicts v LEFT JOIN ins i ON i.source_file = v.file_path
)
SELECT * FROM out
