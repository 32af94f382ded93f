-- Messages posted, queued without a date and fetched per day, and those not fetched by its end.
WITH placed AS (
    SELECT *, coalesce(
        last_value(message_date IGNORE NULLS) OVER (ORDER BY message_id), min(message_date) OVER ()
    ) AS known_since
    FROM messages
), events AS (
    SELECT CAST(message_date AS DATE) AS date, 1 AS post FROM messages WHERE message_date IS NOT NULL
    UNION ALL BY NAME
    SELECT CAST(greatest(message_date, updated_date) AS DATE) AS date, 1 AS fetch_done
    FROM messages
    WHERE status IS NOT NULL AND message_date IS NOT NULL
    UNION ALL BY NAME
    SELECT CAST(known_since AS DATE) AS date, 1 AS stub FROM placed WHERE status IS NULL AND message_date IS NULL
), calendar AS (
    SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM events
)
SELECT date, count(post) AS posted, count(fetch_done) AS fetched, count(stub) AS undated,
       CAST(sum(count(post) + count(stub) - count(fetch_done)) OVER (ORDER BY date) AS BIGINT) AS backlog
FROM (FROM events UNION ALL BY NAME FROM calendar)
GROUP BY date
