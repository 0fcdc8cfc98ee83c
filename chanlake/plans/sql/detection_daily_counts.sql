WITH
/*detections*/
runs AS (
    SELECT (processed_at AT TIME ZONE 'UTC')::DATE AS run_date, count(*)::BIGINT AS runs,
           count(*) FILTER (WHERE error IS NOT NULL)::BIGINT AS failed
    FROM detector_results GROUP BY 1
),
rows_ AS (
    SELECT processed_at::DATE AS run_date, count(*)::BIGINT AS detection_rows,
           count(*) FILTER (WHERE image_category = 'promotional')::BIGINT AS promotional,
           count(*) FILTER (WHERE image_category = 'product_display')::BIGINT AS product_display,
           count(*) FILTER (WHERE image_category = 'lifestyle')::BIGINT AS lifestyle,
           count(*) FILTER (WHERE image_category = 'other')::BIGINT AS other
    FROM detection_rows GROUP BY 1
)
SELECT r.run_date, r.runs, r.failed, coalesce(d.detection_rows, 0)::BIGINT AS detection_rows,
       coalesce(d.promotional, 0)::BIGINT AS promotional, coalesce(d.product_display, 0)::BIGINT AS product_display,
       coalesce(d.lifestyle, 0)::BIGINT AS lifestyle, coalesce(d.other, 0)::BIGINT AS other
FROM runs r LEFT JOIN rows_ d ON d.run_date = r.run_date
