SELECT arrival_seq, visitor_id, visit_id, visit_start_time, visit_date,
       geo.country, geo.continent, geo.city, geo.region,
       device.browser, device.operating_system, device.device_category
FROM raw_sessions
