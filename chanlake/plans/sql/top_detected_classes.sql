WITH
/*detections*/
counts AS (
    SELECT detected_class, count(*)::BIGINT AS detections FROM detection_rows
    WHERE detected_class <> 'none' GROUP BY detected_class
)
SELECT row_number() OVER (ORDER BY detections DESC, detected_class ASC)::INTEGER AS rank, detected_class, detections
FROM counts ORDER BY detections DESC, detected_class ASC LIMIT 10
