-- Every stored cloze record, as the five features and its split.
SELECT split, input_ids, input_mask, masked_lm_positions, masked_lm_ids, masked_lm_weights
FROM cloze_records
