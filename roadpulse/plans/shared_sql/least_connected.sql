-- For each node of a table of symmetric edges a, b that include all loops: the least node connected to it.
WITH RECURSIVE spread (node, least_node) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM <edges>
    UNION ALL
    SELECT e.b, min(changed.least_node)
    FROM spread changed JOIN <edges> e ON e.a = changed.node JOIN recurring.spread known ON known.node = e.b
    WHERE changed.least_node < known.least_node GROUP BY e.b
)
SELECT * FROM spread
