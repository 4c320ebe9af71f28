SELECT profession, city_id, dt, count(*) OVER search AS attempts,
       request_id AS last_request_id, requested_at AS last_requested_at, status_code AS last_status_code
FROM collector_requests
WINDOW search AS (PARTITION BY profession, city_id, dt)
QUALIFY count(*) FILTER (status_code BETWEEN 200 AND 299) OVER search = 0
    AND row_number() OVER (search ORDER BY requested_at DESC, request_id DESC) = 1
