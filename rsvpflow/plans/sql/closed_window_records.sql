-- Records with 03:00 < t <= 09:00 on 2026-05-15, t = mtime cut to the second.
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
SELECT "partition", "offset" FROM typed
WHERE mtime >= epoch_ms(TIMESTAMP '2026-05-15 09:00:00') - 6 * 3600000 + 1000 AND mtime < epoch_ms(TIMESTAMP '2026-05-15 09:00:00') + 1000
