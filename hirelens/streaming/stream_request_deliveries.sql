SELECT DISTINCT r.request_id, line_id, status_code,
       (epoch_us(received_at) - epoch_us(requested_at)) // 1000000 AS delay_seconds
FROM collector_requests r
LEFT JOIN vacancy_feed f
       ON f.request_id = r.request_id AND received_at BETWEEN requested_at AND requested_at + INTERVAL 1 HOUR
