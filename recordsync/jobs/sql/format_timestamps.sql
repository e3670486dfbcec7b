SELECT id, strftime(make_timestamp(epoch_us(created_date)), '%Y-%m-%dT%H:%M:%S.000Z') AS created_text,
       strftime(close_date, '%Y-%m-%dT00:00:00.000Z') AS close_text
FROM opportunities
