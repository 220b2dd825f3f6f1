SELECT *, CASE WHEN regexp_full_match(shipment_date, '\d{4}-\d\d-\d\d')
               THEN TRY_CAST(shipment_date AS DATE) END AS shipment_day
FROM deliveries_silver
