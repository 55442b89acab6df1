-- Each member-graph node with its component (least reachable id), name and age.
WITH RECURSIVE sym AS (
  SELECT src AS a, dst AS b FROM graph_edges UNION SELECT dst, src FROM graph_edges
),
walk(id, label) AS (
  SELECT id, id FROM graph_nodes
  UNION
  SELECT s.b, w.label FROM walk AS w JOIN sym AS s ON s.a = w.id
)
SELECT c.component, n.id, n.name, CAST(n.age AS INTEGER) AS age
FROM graph_nodes AS n
JOIN (SELECT id, min(label) AS component FROM walk GROUP BY id) AS c USING (id)
