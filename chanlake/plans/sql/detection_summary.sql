WITH
/*detections*/
out AS (
    SELECT NULL::VARCHAR AS image_category, count(*)::BIGINT AS detection_rows, count(DISTINCT image_path)::BIGINT AS images, 1 AS total
    FROM detection_rows
    UNION ALL
    SELECT image_category, count(*)::BIGINT, count(DISTINCT image_path)::BIGINT, 0 FROM detection_rows GROUP BY image_category
)
SELECT image_category, detection_rows, images FROM out ORDER BY total DESC, detection_rows DESC, image_category ASC
