-- Lake files to message facts, as CTEs.
lake_json AS (
    SELECT file_path, scrape_date, written_at, body, json_valid(body) AS is_json
    FROM lake_files
    WHERE file_path LIKE '%.json'
),
lake_docs AS (
    SELECT file_path, scrape_date, written_at, is_json,
           CASE WHEN NOT is_json THEN NULL
                WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
                WHEN json_type(body) = 'OBJECT' THEN [body::JSON]
           END AS els
    FROM lake_json
),
lake_elems AS (
    SELECT d.file_path, d.scrape_date, d.written_at, t.pos::INTEGER AS source_pos, d.els[t.pos + 1] AS e
    FROM (SELECT * FROM lake_docs WHERE els IS NOT NULL) d, unnest(range(len(d.els))) AS t(pos)
),
lake_fields AS (
    SELECT file_path, scrape_date, written_at, source_pos,
           json_type(e) = 'OBJECT' AS is_object,
           json_extract(e, '$.message_id') AS j_id,
           json_extract(e, '$.channel_name') AS j_channel,
           json_extract(e, '$.message_date') AS j_date,
           json_extract(e, '$.message_text') AS j_text,
           json_extract(e, '$.has_media') AS j_media,
           json_extract(e, '$.image_path') AS j_path,
           json_extract(e, '$.views') AS j_views,
           json_extract(e, '$.forwards') AS j_forwards
    FROM lake_elems
),
lake_parsed AS (
    SELECT *,
           CASE WHEN json_type(j_date) = 'VARCHAR' THEN
               CASE WHEN regexp_matches(j_date ->> '$', '([+-][0-9]{2}(:?[0-9]{2})?|Z)$')
                    THEN TRY_CAST(j_date ->> '$' AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                    ELSE TRY_CAST(j_date ->> '$' AS TIMESTAMP) END
           END AS p_date,
           (j_id IS NULL OR json_type(j_id) = 'NULL'
               OR (json_type(j_id) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(j_id AS BIGINT) IS NOT NULL
                   AND TRY_CAST(j_id AS DOUBLE) = floor(TRY_CAST(j_id AS DOUBLE)))) AS ok_id,
           (j_views IS NULL OR json_type(j_views) = 'NULL'
               OR (json_type(j_views) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   AND TRY_CAST(j_views AS DOUBLE) = floor(TRY_CAST(j_views AS DOUBLE))
                   AND TRY_CAST(j_views AS DOUBLE) BETWEEN -2147483648 AND 2147483647)) AS ok_views,
           (j_forwards IS NULL OR json_type(j_forwards) = 'NULL'
               OR (json_type(j_forwards) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   AND TRY_CAST(j_forwards AS DOUBLE) = floor(TRY_CAST(j_forwards AS DOUBLE))
                   AND TRY_CAST(j_forwards AS DOUBLE) BETWEEN -2147483648 AND 2147483647)) AS ok_forwards,
           (j_media IS NULL OR json_type(j_media) IN ('NULL', 'BOOLEAN')) AS ok_media
    FROM lake_fields
),
lake_records AS (
    SELECT file_path AS source_file, scrape_date, written_at, source_pos, is_object,
           is_object AND NOT (ok_id AND ok_views AND ok_forwards AND ok_media
                              AND (j_date IS NULL OR json_type(j_date) = 'NULL' OR p_date IS NOT NULL)) AS bad,
           TRY_CAST(j_id AS BIGINT) AS message_id,
           j_channel ->> '$' AS channel_name,
           p_date AS message_date,
           j_text ->> '$' AS message_text,
           CASE WHEN j_media IS NULL THEN false ELSE TRY_CAST(j_media AS BOOLEAN) END AS has_media,
           j_path ->> '$' AS image_path,
           CASE WHEN j_views IS NULL THEN 0 ELSE TRY_CAST(j_views AS INTEGER) END AS views,
           CASE WHEN j_forwards IS NULL THEN 0 ELSE TRY_CAST(j_forwards AS INTEGER) END AS forwards
    FROM lake_parsed
),
lake_verdicts AS (
    SELECT d.file_path, d.scrape_date, d.written_at,
           CASE WHEN NOT d.is_json THEN 'invalid_json'
                WHEN d.els IS NULL THEN 'not_object'
                WHEN coalesce(bool_or(NOT r.is_object), false) THEN 'not_object'
                WHEN coalesce(bool_or(r.bad), false) THEN 'bad_value'
           END AS reason,
           count(r.source_pos) AS n_records
    FROM lake_docs d LEFT JOIN lake_records r ON r.source_file = d.file_path
    GROUP BY d.file_path, d.scrape_date, d.written_at, d.is_json, d.els IS NULL
),
accepted_records AS (
    SELECT r.* FROM lake_records r
    JOIN lake_verdicts v ON v.file_path = r.source_file AND v.reason IS NULL
),
ranked_records AS (
    SELECT *, row_number() OVER (PARTITION BY message_id, channel_name ORDER BY source_file, source_pos) AS rn
    FROM accepted_records
),
raw_messages AS (
    SELECT message_id, channel_name, message_date, message_text, has_media, image_path, views, forwards,
           source_file, source_pos, TIMESTAMP '2026-01-01 00:00:00' AS loaded_at
    FROM ranked_records
    WHERE message_id IS NULL OR channel_name IS NULL OR rn = 1
),
/*staging*/
