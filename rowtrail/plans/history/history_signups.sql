SELECT name, email, make_timestamp(epoch_us(created_at))::DATE AS signup_date, created_at
FROM customer_history
ORDER BY created_at DESC NULLS LAST
