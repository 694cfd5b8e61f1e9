-- Each log row's RSVP time, floored to the second; null for non-records and bad mtime.
WITH recs AS (
    SELECT "partition", "offset", "timestamp", CAST(decode(value) AS JSON) AS j
    FROM rsvp_log
    WHERE octet_length(value) > 0 AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
), typed AS (
    SELECT "partition", "offset", "timestamp", j,
           CASE WHEN json_type(j, '$.mtime') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.mtime') AS BIGINT) END AS mtime,
           CASE WHEN json_type(j, '$.group.group_country') = 'VARCHAR' THEN json_extract_string(j, '$.group.group_country') END AS country,
           CASE WHEN json_type(j, '$.group.group_city') = 'VARCHAR' THEN json_extract_string(j, '$.group.group_city') END AS city
    FROM recs
)
SELECT l."partition", l."offset", epoch_ms(t.mtime - ((t.mtime % 1000) + 1000) % 1000) AS rsvp_time
FROM rsvp_log l LEFT JOIN typed t ON l."partition" = t."partition" AND l."offset" = t."offset"
