-- Opening month, weekday and hour of every request as sine and cosine pairs.
SELECT request_id,
       sin(2 * pi() * opening_month / 12) AS month_sin, cos(2 * pi() * opening_month / 12) AS month_cos,
       sin(2 * pi() * opening_dow / 7) AS dow_sin, cos(2 * pi() * opening_dow / 7) AS dow_cos,
       sin(2 * pi() * opening_hour / 24) AS hour_sin, cos(2 * pi() * opening_hour / 24) AS hour_cos
FROM requests
