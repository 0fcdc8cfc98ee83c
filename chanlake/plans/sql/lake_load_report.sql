WITH
/*lake*/
per_file AS (
    SELECT v.file_path, v.n_records::BIGINT AS records,
           count(r.source_file)::BIGINT AS inserted
    FROM lake_verdicts v LEFT JOIN raw_messages r ON r.source_file = v.file_path
    WHERE v.reason IS NULL
    GROUP BY v.file_path, v.n_records
),
files AS (
    SELECT file_path, records, inserted, (records - inserted)::BIGINT AS skipped, 0::BIGINT AS rejected_files
    FROM per_file
)
SELECT * FROM files
UNION ALL
SELECT NULL, coalesce(sum(records), 0)::BIGINT, coalesce(sum(inserted), 0)::BIGINT, coalesce(sum(skipped), 0)::BIGINT,
       (SELECT count(*) FROM lake_verdicts WHERE reason IS NOT NULL)::BIGINT
FROM files
