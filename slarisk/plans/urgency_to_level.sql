-- Urgency level of every request's label, exact text.
SELECT request_id, urgency,
       CASE urgency WHEN 'No emergency' THEN 0 WHEN 'Urgency' THEN 1 WHEN 'Emergency' THEN 2 END::INTEGER AS urgency_level
FROM requests
