-- Detector output to raw detection rows, as CTEs.
det_runs AS (
    SELECT image_path, processed_at AT TIME ZONE 'UTC' AS processed_at,
           list_filter(coalesce(boxes, []), lambda b: b.confidence >= 0.35) AS kept
    FROM detector_results
    WHERE error IS NULL
),
det_cat AS (
    SELECT *,
           CASE WHEN has_person AND has_product THEN 'promotional'
                WHEN has_product THEN 'product_display'
                WHEN has_person THEN 'lifestyle'
                ELSE 'other' END AS image_category
    FROM (SELECT *,
                 len(list_filter(kept, lambda b: b.class_name = 'person')) > 0 AS has_person,
                 len(list_filter(kept, lambda b: b.class_name IN ('bottle', 'cup', 'bowl', 'vase', 'book', 'scissors',
                     'toothbrush', 'handbag', 'backpack', 'suitcase'))) > 0 AS has_product
          FROM det_runs)
),
det_boxes AS (
    SELECT image_path, processed_at, image_category, len(kept)::INTEGER AS total_detections,
           unnest(CASE WHEN len(kept) > 0 THEN kept
                       ELSE [{'class_id': NULL::INTEGER, 'class_name': 'none', 'confidence': 0.0::DOUBLE}] END) AS b
    FROM det_cat
),
det_paths AS (
    SELECT *, list_filter(string_split(image_path, '/'), lambda s: s <> '' AND s <> '.') AS segs
    FROM det_boxes
),
detection_rows AS (
    SELECT image_path,
           CASE WHEN regexp_matches(trim(stem), '^[+-]?[0-9]+(_[0-9]+)*$')
                THEN TRY_CAST(replace(trim(stem), '_', '') AS BIGINT) END AS message_id,
           CASE WHEN list_position(segs, 'images') IS NOT NULL AND list_position(segs, 'images') < len(segs)
                THEN segs[list_position(segs, 'images') + 1] END AS channel_name,
           b.class_name AS detected_class,
           round_even(b.confidence, 4) AS confidence_score,
           image_category,
           total_detections,
           processed_at
    FROM (SELECT *, CASE WHEN regexp_matches(segs[-1], '^.+\.[^.]*$')
                         THEN regexp_extract(segs[-1], '^(.+)\.[^.]*$', 1) ELSE segs[-1] END AS stem
          FROM det_paths)
),
