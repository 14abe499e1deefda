-- Metadata (variable, file) pairs with no cell, and why.
SELECT DISTINCT m.variable, m.class_file,
       CASE WHEN m.class_file IN (SELECT class_file FROM phenotype_cell) THEN 'no column' ELSE 'no file' END AS reason
FROM phenotype_meta AS m
WHERE NOT EXISTS (SELECT 1 FROM phenotype_cell AS c WHERE c.class_file = m.class_file AND c.variable = m.variable)
