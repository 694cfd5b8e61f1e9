-- Each log record: empty, rejected (not one JSON text), not_object or valid.
SELECT "partition", "offset",
       CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
            WHEN NOT json_valid(decode(value)) THEN 'rejected'
            WHEN json_type(decode(value)) <> 'OBJECT' THEN 'not_object'
            ELSE 'valid' END AS status
FROM rsvp_log
