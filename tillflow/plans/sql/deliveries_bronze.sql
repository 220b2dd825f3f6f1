SELECT * EXCLUDE (arrived_at), timezone('Europe/London', timezone('UTC', arrived_at)) AS load_timestamp,
       load_timestamp::DATE AS processing_date
FROM inbound_deliveries
