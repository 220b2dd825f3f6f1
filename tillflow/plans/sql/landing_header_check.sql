SELECT path, feed,
       CASE WHEN feed IS NULL THEN 'UNKNOWN_FEED' WHEN header = '' THEN 'EMPTY'
            WHEN len(string_split(header, separator)) <> len(string_split(expected, separator)) THEN 'WRONG_COUNT'
            WHEN header <> expected THEN 'WRONG_NAMES' ELSE 'OK' END AS status,
       if(header <> '', len(string_split(header, separator)), NULL)::INTEGER AS column_count
FROM (SELECT path, regexp_replace(regexp_split_to_array(content, '\r?\n')[1], '^\x{FEFF}', '') AS header
      FROM feed_files)
LEFT JOIN (VALUES ('daily_sales', ';', 'TransactionID;TransactionDateTime;StoreID;ProductDetailsJson;PaymentMethod'),
                  ('inbound_deliveries', ',', 'ReceiptID,ShipmentDate,StoreID,SupplierID,ProductID,ProductName,'
                                              || 'QuantityShipped,UnitOfMeasure,UnitCost,TotalCost,ExpiryDate,Remarks')
          ) layouts (feed, separator, expected) ON starts_with(path, '/landing/' || feed || '/')
