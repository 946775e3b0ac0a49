WITH compared AS (
    SELECT *, payload = lag(payload) OVER log AS is_retry, sent_at < max(sent_at) OVER log AS is_late
    FROM (SELECT *, count(*) AS copies FROM topic_messages GROUP BY ALL)
    WINDOW log AS (PARTITION BY topic, partition_no ORDER BY offset_no)
)
SELECT topic, partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset, count(*) AS messages,
       sum(copies - 1)::BIGINT AS redelivered, max(offset_no) - min(offset_no) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (is_retry) AS retries, count(*) FILTER (is_late) AS late_messages
FROM compared GROUP BY ALL
