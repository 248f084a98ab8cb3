WITH lines AS (
    SELECT DISTINCT *, coalesce(cache_hit, false) OR coalesce(backend_ok, false) AS ok
    FROM attempt_log WHERE request_id IS NOT NULL),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt_ts, retry_count, ok, query_type NULLS FIRST) AS place,
        bool_or(ok) OVER (PARTITION BY request_id) AS answered,
        bool_or(NOT ok AND retry_count >= 2) OVER (PARTITION BY request_id) AS dead
    FROM lines)
SELECT query_type, count(*) AS first_failed, count(*) FILTER (answered) AS recovered,
    count(*) FILTER (NOT answered AND dead) AS dead_lettered, count(*) FILTER (answered) / count(*) AS recovery_rate
FROM firsts WHERE place = 1 AND NOT ok GROUP BY query_type
