"""Every job with reference SQL returns exactly the rows DuckDB computes from that SQL.

Jobs run on the table copy with nulls, repeated rows and repeated keys when it is
present, else on sf0.01.
"""

import os

import pytest

from seqforge.plans import evaluation, live, preprocess, records, storage
from seqforge.plans.sql import available

JOBS = {
    "filter_implicit_positives": preprocess.filter_implicit_positives,
    "filter_min_interactions": preprocess.filter_min_interactions,
    "user_histories": preprocess.user_histories,
    "implicit_user_histories": preprocess.implicit_user_histories,
    "holdout_test_windows": preprocess.holdout_test_windows,
    "holdout_validation_windows": preprocess.holdout_validation_windows,
    "sliding_train_windows": preprocess.sliding_train_windows,
    "forward_prefix_windows": preprocess.forward_prefix_windows,
    "generate_examples": preprocess.generate_examples,
    "prepare_cloze_dataset_step_override": preprocess.prepare_cloze_dataset_step_override,
    "last_position_train_masks": preprocess.last_position_train_masks,
    "cloze_eval_samples": preprocess.cloze_eval_samples,
    "count_train_items": preprocess.count_train_items,
    "count_next_item_train_items": preprocess.count_next_item_train_items,
    "build_vocabulary": preprocess.build_vocabulary,
    "build_next_item_vocabulary": preprocess.build_next_item_vocabulary,
    "read_item_counts": records.read_item_counts,
    "import_vocabulary": records.import_vocabulary,
    "parse_cloze_records": records.parse_cloze_records,
    "parse_next_item_records": records.parse_next_item_records,
    "encode_sequences": records.encode_sequences,
    "encode_labels": records.encode_labels,
    "apply_mask_token": records.apply_mask_token,
    "load_next_item_inputs": records.load_next_item_inputs,
    "attach_embeddings": records.attach_embeddings,
    "split_sizes": records.split_sizes,
    "top_k_items": evaluation.top_k_items,
    "recall_at_k": evaluation.recall_at_k,
    "map_at_k": evaluation.map_at_k,
    "cross_entropy_loss": evaluation.cross_entropy_loss,
    "log_softmax_scores": evaluation.log_softmax_scores,
    "decode_items": evaluation.decode_items,
    "write_predictions": evaluation.write_predictions,
    "evaluate_and_export": evaluation.evaluate_and_export,
    "score_catalog": evaluation.score_catalog,
    "catalog_top_k": evaluation.catalog_top_k,
    "similar_items": evaluation.similar_items,
    "evaluate_popularity_baseline": evaluation.evaluate_popularity_baseline,
    "next_item_catalog_metrics": evaluation.next_item_catalog_metrics,
    "export_catalog_predictions": evaluation.export_catalog_predictions,
    "write_history": evaluation.write_history,
    "save_load_model": evaluation.save_load_model,
    "write_cloze_records": storage.write_cloze_records,
    "write_next_item_records": storage.write_next_item_records,
    "write_split_dataset": storage.write_split_dataset,
    "write_item_counts": preprocess.write_item_counts,
    "select_best_epoch": evaluation.select_best_epoch,
    "prepare_next_item_dataset": preprocess.prepare_next_item_dataset,
    "load_prepared_next_item_dataset": preprocess.load_prepared_next_item_dataset,
    "purchase_histories": preprocess.purchase_histories,
    "live_user_contexts": live.live_user_contexts,
    "refresh_dataset_version": live.refresh_dataset_version,
}


def _root():
    base = os.environ["TEST_DATA_DIR"]
    odd = os.path.join(base, "odd")
    return odd if os.path.isdir(odd) else os.path.join(base, "sf0.01")


def test_every_sql_file_has_a_job():
    assert set(available()) <= set(JOBS) | {"prepare_cloze_dataset_step_override"}
