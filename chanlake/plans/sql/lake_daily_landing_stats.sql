WITH
/*lake*/
late AS (
    SELECT r.source_file, count(*) AS n
    FROM accepted_records r
    WHERE r.message_date IS NOT NULL AND date_diff('day', r.message_date::DATE, r.scrape_date) > 7
    GROUP BY r.source_file
)
SELECT v.scrape_date, count(*)::BIGINT AS files,
       count(*) FILTER (WHERE v.reason IS NOT NULL)::BIGINT AS rejected_files,
       coalesce(sum(v.n_records) FILTER (WHERE v.reason IS NULL), 0)::BIGINT AS records,
       coalesce(sum(l.n) FILTER (WHERE v.reason IS NULL), 0)::BIGINT AS late_records,
       count(*) FILTER (WHERE (v.written_at AT TIME ZONE 'UTC')::DATE > v.scrape_date)::BIGINT AS late_written_files
FROM lake_verdicts v LEFT JOIN late l ON l.source_file = v.file_path
GROUP BY v.scrape_date
