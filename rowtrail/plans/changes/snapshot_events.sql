WITH images AS (
    SELECT id, {'id': id, 'name': name, 'email': email,
                'created_at': epoch_us(created_at), 'updated_at': epoch_us(updated_at)} AS image
    FROM source_customers
)
SELECT id, CASE WHEN false THEN image END AS before, image AS after, 'r' AS op,
       epoch_ms(TIMESTAMP '2025-03-01 00:00:00') AS ts_ms,
       'public' AS source_schema, 'customers' AS source_table, 'cdc.public.customers' AS topic
FROM images
