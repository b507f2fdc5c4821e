-- Ratings strictly above the implicit-positive threshold.
SELECT user_id, item_id, rating, ts FROM ratings WHERE rating IS NOT NULL AND rating > 2.0
