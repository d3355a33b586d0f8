WITH versions AS (
    SELECT id, make_timestamp(epoch_us(valid_from)) AS opened, make_timestamp(epoch_us(valid_to)) AS closed
    FROM customer_history
),
days AS (
    SELECT unnest(generate_series(min(opened)::DATE, max(opened)::DATE, INTERVAL 1 DAY))::DATE AS day FROM versions
)
SELECT day,
       (SELECT count(DISTINCT id) FROM versions WHERE opened <= day AND (closed IS NULL OR closed > day))
           AS live_customers,
       (SELECT count(*) FROM versions WHERE opened::DATE = day) AS versions_opened,
       (SELECT count(*) FROM versions WHERE closed::DATE = day) AS versions_closed
FROM days
