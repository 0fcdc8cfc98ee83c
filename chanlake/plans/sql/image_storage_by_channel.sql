WITH
segs AS (
    SELECT path, length, modification_time AT TIME ZONE 'UTC' AS modification_time,
           list_filter(string_split(path, '/'), lambda s: s <> '' AND s <> '.') AS segs
    FROM image_files
),
parsed AS (
    SELECT *, CASE WHEN regexp_matches(segs[-1], '^.+\.[^.]*$') THEN regexp_extract(segs[-1], '^(.+)\.[^.]*$', 1)
                   ELSE segs[-1] END AS stem,
           CASE WHEN list_position(segs, 'images') IS NOT NULL AND list_position(segs, 'images') < len(segs)
                THEN segs[list_position(segs, 'images') + 1] END AS channel_name,
           (path LIKE '%.jpg' OR path LIKE '%.jpeg' OR path LIKE '%.png' OR path LIKE '%.webp') AS scannable
    FROM segs
),
scan AS (
    SELECT path AS image_path,
           CASE WHEN regexp_matches(trim(stem), '^[+-]?[0-9]+(_[0-9]+)*$')
                THEN TRY_CAST(replace(trim(stem), '_', '') AS BIGINT) END AS message_id,
           channel_name, length, modification_time
    FROM parsed WHERE scannable
)
SELECT CASE WHEN list_position(segs, 'images') IS NOT NULL AND list_position(segs, 'images') + 1 < len(segs)
            THEN segs[list_position(segs, 'images') + 1] END AS channel_name,
       count(*)::BIGINT AS files, sum(length)::BIGINT AS bytes,
       count(*) FILTER (WHERE scannable)::BIGINT AS scannable, count(*) FILTER (WHERE length = 0)::BIGINT AS empty,
       (count(*) - count(*) FILTER (WHERE scannable))::BIGINT AS skipped
FROM parsed GROUP BY 1
