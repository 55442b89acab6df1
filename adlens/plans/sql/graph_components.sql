-- Member-graph vertices (nodes and edge endpoints) labelled by the least id of their component.
WITH RECURSIVE sym AS (
  SELECT src AS a, dst AS b FROM graph_edges UNION SELECT dst, src FROM graph_edges
),
verts AS (SELECT id FROM graph_nodes UNION SELECT a FROM sym),
walk(id, label) AS (
  SELECT id, id FROM verts
  UNION
  SELECT s.b, w.label FROM walk AS w JOIN sym AS s ON s.a = w.id
)
SELECT id, min(label) AS component FROM walk GROUP BY id
