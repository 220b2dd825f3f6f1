SELECT field[1] AS receipt_id, field[2] AS shipment_date, field[3] AS store_id, field[4] AS supplier_id,
       field[5] AS product_id, field[6] AS product_name, number[7] AS quantity_shipped, field[8] AS unit_of_measure,
       number[9] AS unit_cost, number[10] AS total_cost, field[11] AS expiry_date, field[12] AS remarks,
       source_file, load_timestamp, processing_date
FROM (SELECT *, list_transform(field,
                               lambda f: if(regexp_full_match(f, '[0-9eE.+-]+'), TRY_CAST(f AS DOUBLE), NULL)) AS number
      FROM csv_records WHERE feed = 'inbound_deliveries')
