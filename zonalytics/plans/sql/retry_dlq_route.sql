-- Failed attempts with the raised count and their topic.
SELECT request_id, retry_count + 1 AS retry_count,
       CASE WHEN retry_count + 1 < 3 THEN 'reintentos_topic' ELSE 'dlq_topic' END AS topic,
       query_type, zone_id, conf, zone_b, bins
FROM attempt_log
WHERE NOT cache_hit AND NOT coalesce(backend_ok, false)
