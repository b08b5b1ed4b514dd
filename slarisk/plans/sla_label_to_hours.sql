-- Allowed hours of every request's SLA label, exact text.
SELECT request_id, sla_label,
       CASE sla_label
         WHEN '45 min (0.75h)' THEN 0.75 WHEN '60 min (1h)' THEN 1 WHEN '120 min (2h)' THEN 2 WHEN '3h' THEN 3
         WHEN '5h' THEN 5 WHEN '12h' THEN 12 WHEN '24h' THEN 24 WHEN '10 days (240h)' THEN 240 END::DOUBLE AS sla_hours
FROM requests
