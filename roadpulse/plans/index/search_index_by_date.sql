SELECT * FROM {{documents}} WHERE window_end BETWEEN TIMESTAMP '2025-03-08' AND TIMESTAMP '2025-03-10 08:00'
