-- Every stored next-item record, as the three features and its split.
SELECT split, input_ids, input_mask, label FROM next_item_records
