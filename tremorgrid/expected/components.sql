-- Each of nodes(node) with the smallest node that the symmetric links(one, other) connect it to.
WITH RECURSIVE reached(node, origin) AS (
  SELECT node, node FROM nodes WHERE node NOT IN (SELECT one FROM links WHERE other < one)
  UNION
  SELECT other, origin FROM reached JOIN links ON one = node WHERE other > origin
)
SELECT node, min(origin) AS component FROM reached GROUP BY node
