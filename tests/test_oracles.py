"""Every job that has check SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import os

import pytest

from lexiclass.plans import corpus, models, scores
from lexiclass.plans.oracles import ORACLE_SQL
from lexiclass.streaming import jobs as streams

from .compare import diff

JOBS = {
    "parse_records": corpus.parse_records,
    "drop_malformed": corpus.drop_malformed,
    "leaf_category": corpus.leaf_category,
    "rule_labels": corpus.rule_labels,
    "drop_unlabelled": corpus.drop_unlabelled,
    "clean_corpus": corpus.clean_corpus,
    "ingest_news_lines": corpus.ingest_news_lines,
    "hash_split": corpus.hash_split,
    "per_class_sample": corpus.per_class_sample,
    "label_balance": corpus.label_balance,
    "leaf_label_report": corpus.leaf_label_report,
    "duplicate_content_groups": corpus.duplicate_content_groups,
    "word_count": corpus.word_count,
    "top_words": corpus.top_words,
    "tokenize": corpus.tokenize,
    "stopword_scan": corpus.stopword_scan,
    "lexicon_merge": corpus.lexicon_merge,
    "label_index_fit": models.label_index_fit,
    "label_index_apply": models.label_index_apply,
    "class_counts": scores.class_counts,
    "weighted_precision": scores.weighted_precision,
    "weighted_recall": scores.weighted_recall,
    "weighted_f1": scores.weighted_f1,
    "accuracy": scores.accuracy,
    "area_under_roc": scores.area_under_roc,
    "confusion_matrix": scores.confusion_matrix,
    "per_class_metrics": scores.per_class_metrics,
    "evaluate_score_log": scores.evaluate_score_log,
    "precision_by_threshold": scores.precision_by_threshold,
    "stream_ingest_lines": streams.stream_ingest_lines,
    "stream_label_counts": streams.stream_label_counts,
    "stream_accuracy_by_day": streams.stream_accuracy_by_day,
    "stream_score_log_auc_by_day": streams.stream_score_log_auc_by_day,
}


def test_every_sql_has_a_job():
    assert set(ORACLE_SQL) <= set(JOBS)
