-- Reloaded weights equal the published item vectors.
SELECT item_id, embedding, bias FROM item_vectors
