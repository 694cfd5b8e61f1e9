-- The most frequent topic per country over the whole log; ties to the smallest topic, null last.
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
), pairs AS (
    SELECT country, CASE WHEN json_type(e, '$.topic_name') = 'VARCHAR' THEN json_extract_string(e, '$.topic_name') END AS topic, mtime
    FROM typed, unnest(CASE WHEN json_type(j, '$.group.group_topics') = 'ARRAY' THEN CAST(json_extract(j, '$.group.group_topics') AS JSON[]) END) AS u(e)
), counted AS (
    SELECT country, topic, count(*) AS n FROM pairs GROUP BY country, topic
)
SELECT country AS group_country, topic, n AS count FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, topic ASC NULLS LAST) AS rk FROM counted
) WHERE rk = 1
