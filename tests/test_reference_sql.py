"""Every job with a reference statement gives the statement's rows (floats to 1e-9)."""

import pytest

from tests.compare import assert_same_rows, duck
from textbayes.plans import corpus, incoming, packed, saved_models, storage
from textbayes.plans import reference_sql as R

CASES = {
    "corpus_documents": (corpus.corpus_documents_job, R.CORPUS_DOCUMENTS_SQL),
    "train_test_split": (corpus.train_test_split_job, R.TRAIN_TEST_SPLIT_SQL),
    "train_model": (corpus.train_model_job, R.MODEL_CLASSES_SQL),
    "class_doc_counts": (corpus.class_doc_counts_job, R.CLASS_DOC_COUNTS_SQL),
    "class_term_counts": (corpus.class_term_counts_job, R.CLASS_TERM_COUNTS_SQL),
    "vocabulary": (corpus.vocabulary_job, R.VOCABULARY_SQL),
    "vocabulary_size": (corpus.vocabulary_size_job, R.VOCABULARY_SIZE_SQL),
    "class_token_totals": (corpus.class_token_totals_job, R.CLASS_TOKEN_TOTALS_SQL),
    "class_priors": (corpus.class_priors_job, R.CLASS_PRIORS_SQL),
    "term_likelihoods": (corpus.term_likelihoods_job, R.TERM_LIKELIHOODS_SQL),
    "doc_class_scores": (corpus.doc_class_scores_job, R.DOC_CLASS_SCORES_SQL),
    "predict": (corpus.predict_job, R.PREDICTIONS_SQL),
    "train_and_classify": (corpus.train_and_classify_job, R.TRAIN_AND_CLASSIFY_SQL),
    "holdout_accuracy": (corpus.holdout_accuracy_job, R.HOLDOUT_ACCURACY_SQL),
    "confusion_matrix": (corpus.confusion_matrix_job, R.CONFUSION_MATRIX_SQL),
    "predictions_write": (storage.predictions_write_job, R.PREDICTION_LINES_SQL),
    "best_class": (corpus.best_class_job, R.BEST_CLASS_SQL),
    "predict_by_doc_name": (corpus.predict_by_doc_name_job, R.PREDICT_BY_DOC_NAME_SQL),
    "null_document_guard": (corpus.null_document_guard_job, R.NULL_DOCUMENT_GUARD_SQL),
    "doc_key_from_path": (corpus.doc_key_from_path_job, R.DOC_KEY_FROM_PATH_SQL),
    "lines_to_text": (corpus.lines_to_text_job, R.LINES_TO_TEXT_SQL),
    "legacy_pack_corpus": (corpus.legacy_pack_corpus_job, R.LEGACY_PACK_SQL),
    "pack_corpus": (storage.pack_corpus_job, R.PACKED_CORPUS_SQL),
    "tokenize": (corpus.tokenize_job, R.TOKENS_SQL),
    "corpus_current_files": (corpus.corpus_current_files_job, R.CURRENT_FILES_SQL),
    "exact_stratified_split": (corpus.exact_stratified_split_job, R.EXACT_STRATIFIED_SPLIT_SQL),
    "select_classes": (corpus.select_classes_job, R.SELECT_CLASSES_SQL),
    "file_name_collisions": (corpus.file_name_collisions_job, R.FILE_NAME_COLLISIONS_SQL),
    "corpus_profile": (corpus.corpus_profile_job, R.CORPUS_PROFILE_SQL),
    "train_test_overlap": (corpus.train_test_overlap_job, R.TRAIN_TEST_OVERLAP_SQL),
    "path_layout_validation": (corpus.path_layout_validation_job, R.PATH_LAYOUT_SQL),
    "packed_scan": (packed.packed_scan_job, R.PACKED_SCAN_SQL),
    "doc_key_parse": (packed.doc_key_parse_job, R.DOC_KEY_PARSE_SQL),
    "packed_key_validation": (packed.packed_key_validation_job, R.PACKED_KEY_VALIDATION_SQL),
    "legacy_packed_records": (packed.legacy_packed_records_job, R.LEGACY_PACKED_SQL),
    "term_counts_scan": (saved_models.term_counts_scan_job, R.TERM_COUNTS_SCAN_SQL),
    "merge_saved_term_counts": (saved_models.merge_saved_term_counts_job, R.MERGE_SAVED_TERM_COUNTS_SQL),
    "rebuild_model_from_count_lines": (saved_models.rebuild_model_from_count_lines_job, R.REBUILD_FROM_COUNT_LINES_SQL),
    "late_arrivals_report": (incoming.late_arrivals_report_job, R.LATE_ARRIVALS_SQL),
    "unknown_term_share": (corpus.unknown_term_share_job, R.UNKNOWN_TERM_SHARE_SQL),
    "top_terms_per_class": (corpus.top_terms_per_class_job, R.TOP_TERMS_PER_CLASS_SQL),
    "sorted_output": (corpus.sorted_output_job, R.SORTED_OUTPUT_SQL),
    "run_counts": (corpus.run_counts_job, R.RUN_COUNTS_SQL),
}

# The dirty copy of the tables is checked on the jobs that handle its oddities.
ODD = [
    "corpus_documents", "train_model", "predict", "lines_to_text", "legacy_pack_corpus", "corpus_current_files",
    "path_layout_validation", "packed_scan", "packed_key_validation", "legacy_packed_records", "term_counts_scan",
    "rebuild_model_from_count_lines", "late_arrivals_report", "file_name_collisions", "train_test_overlap",
]


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, tables_dir, con, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), con, sql)


@pytest.mark.parametrize("name", ODD)
def test_job_matches_reference_on_dirty_tables(spark, odd_dir, odd_con, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), odd_con, sql)
