WITH
/*detections*/
out AS (
    SELECT channel_name, detected_class, count(*)::BIGINT AS detections, count(DISTINCT image_path)::BIGINT AS images,
           avg(confidence_score)::DOUBLE AS avg_confidence
    FROM detection_rows WHERE detected_class <> 'none'
    GROUP BY channel_name, detected_class
)
SELECT * FROM out
