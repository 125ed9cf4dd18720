-- Events with the greatest event time among those that arrived before them.
SELECT *, max(ts_ms) OVER (ORDER BY arrived_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_ms
FROM <events>
