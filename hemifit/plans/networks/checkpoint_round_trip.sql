-- The tensors of final and trial models, which saving and loading must not change.
SELECT model_id, model_name, layer, kind,
       if(kind = 'weight', [count(*), max(len(cells))], [sum(len(cells))])::INT[] AS shape,
       flatten(list(cells ORDER BY chunk)) AS cells
FROM models JOIN model_weights USING (model_id)
WHERE stage IN ('final', 'trial')
GROUP BY model_id, model_name, layer, kind
