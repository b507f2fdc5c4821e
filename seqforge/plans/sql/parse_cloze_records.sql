-- Cloze records flagged valid when all five feature lengths match the widths.
SELECT sample_id, split,
       coalesce(len(input_ids) = 200 AND len(input_mask) = 200
         AND len(masked_lm_positions) = CASE WHEN split = 'train' THEN 40 ELSE 1 END
         AND len(masked_lm_ids) = CASE WHEN split = 'train' THEN 40 ELSE 1 END
         AND len(masked_lm_weights) = CASE WHEN split = 'train' THEN 40 ELSE 1 END
         AND split IN ('train', 'val', 'test'), false) AS valid
FROM cloze_records
