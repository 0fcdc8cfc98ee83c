WITH
/*detections*/
out AS (
    SELECT image_path, processed_at, len(kept)::INTEGER AS kept_boxes,
           list_sort(list_distinct([b.class_name FOR b IN kept])) AS classes,
           image_category, list_max([b.confidence FOR b IN kept]) AS max_confidence
    FROM det_cat
)
SELECT * FROM out
