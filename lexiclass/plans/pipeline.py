"""Featurising articles and storing everything a scoring job needs in one folder.

A stored pipeline folder holds:

* ``settings`` -- segmentation and filter settings, labels and classifier kind (JSON);
* ``dictionary`` -- the merged segmentation dictionary (Parquet);
* ``stages`` -- a Spark ML ``PipelineModel`` with the stop-word remover, the count
  vectoriser, the label indexer and, once trained, the classifier.

Saving adds a new version below the folder (see ``lexiclass.sources.partitions``), so it
replaces what loaders see without deleting the earlier one; loading a folder without any raises a
``FileNotFoundError`` that names the path, so scoring never silently refits.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LinearSVCModel,
    LogisticRegressionModel,
)
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession

from lexiclass.operators import features as FT
from lexiclass.operators import lexicon as LX
from lexiclass.operators import tokens as TK
from lexiclass.sources import partitions

# Mode of texts whose words are spaced: letter runs and numbers are the tokens, no dictionary is used.
SPACED = "spaced"
SEGMENT_MODES = {SPACED: None, "standard": "best_path", "longest_match": "longest_match", "pos": "best_path"}


@dataclass(frozen=True)
class TextSettings:
    """How articles become token arrays; defaults are the standard settings."""

    segment_mode: str = "standard"
    del_num: bool = False
    del_en: bool = False
    min_term_len: int = 1
    min_term_num: int = 3
    add_nature: bool = False
    vocab_size: int = FT.DEFAULT_VOCAB_SIZE

    def __post_init__(self):
        if self.segment_mode not in SEGMENT_MODES:
            raise ValueError(f"unknown segment mode {self.segment_mode!r}; expected one of {sorted(SEGMENT_MODES)}")
        if self.min_term_len < 1 or self.min_term_num < 1:
            raise ValueError("min_term_len and min_term_num must be positive")


def segment_tokens(
    articles: DataFrame,
    dictionary: DataFrame,
    settings: TextSettings = TextSettings(),
    id_col: str = "line_id",
    content_col: str = "content",
    stats: LX.DictionaryStats | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``id, keep..., tokens`` after segmentation, token filters, optional tags and the length filter.

    The steps run in a fixed order: segment, drop numbers, drop Latin words, drop short
    tokens, append part-of-speech tags, then drop articles with too few tokens. Stop
    words are removed later, so the length filter counts stop words too.
    """
    toks = split_articles(articles, dictionary, settings, id_col, content_col, stats, keep)
    return shaped_tokens(toks, dictionary, settings, id_col, keep)


def split_articles(
    articles: DataFrame,
    dictionary: DataFrame,
    settings: TextSettings,
    id_col: str = "line_id",
    content_col: str = "content",
    stats: LX.DictionaryStats | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``id, keep..., tokens`` right after segmentation, which only ``settings.segment_mode`` decides."""
    if settings.segment_mode == SPACED:
        return TK.tokenize(articles, content_col).select(id_col, *keep, "tokens")
    mode = SEGMENT_MODES[settings.segment_mode]
    return LX.segment(articles, dictionary, mode, id_col, content_col, stats=stats, keep=keep)


def shaped_tokens(
    toks: DataFrame, dictionary: DataFrame, settings: TextSettings, id_col: str = "line_id", keep: tuple[str, ...] = ()
) -> DataFrame:
    """What :func:`segment_tokens` does after segmentation: token filters, tags and the length filter."""
    toks = TK.filter_tokens(toks, "tokens", settings.del_num, settings.del_en, settings.min_term_len)
    if settings.add_nature:
        toks = LX.append_pos(toks, dictionary, id_col, keep=keep)
    return TK.min_token_count(toks, settings.min_term_num)


def segment_corpus(
    articles: DataFrame,
    dictionary: DataFrame,
    stopwords: list[str],
    settings: TextSettings = TextSettings(),
    id_col: str = "line_id",
    keep: tuple[str, ...] = ("label",),
    stats: LX.DictionaryStats | None = None,
) -> DataFrame:
    """``id, keep..., tokens, removed``: one row per article that keeps enough tokens.

    The columns of ``keep`` go through segmentation with their article, which is parsed once.
    """
    toks = segment_tokens(articles, dictionary, settings, id_col, stats=stats, keep=keep)
    return TK.remove_stopwords(toks, stopwords, "tokens", "removed")


@dataclass
class StoredPipeline:
    """Everything needed to featurise and score articles without refitting."""

    settings: TextSettings
    labels: list[str]
    terms: list[str]
    stopwords: list[str]
    dictionary: DataFrame
    classifier: object | None = None
    kind: str | None = None
    extra: dict = field(default_factory=dict)

    # -- stages -----------------------------------------------------------------
    def remover(self) -> StopWordsRemover:
        return TK.stopword_remover(self.stopwords, "tokens", "removed")

    def vectorizer(self) -> CountVectorizerModel:
        return FT.vectorizer(self.terms, "removed", "features")

    def indexer(self) -> StringIndexerModel:
        return FT.label_indexer(self.labels, "label", "label_index")

    # -- featurising and scoring -------------------------------------------------
    def featurise(self, articles: DataFrame, id_col: str = "line_id", keep: tuple[str, ...] = ("label",), stats=None) -> DataFrame:
        """``id, keep..., tokens, removed, features`` (and ``label_index`` when labelled)."""
        docs = segment_corpus(articles, self.dictionary, self.stopwords, self.settings, id_col, keep, stats)
        vec = self.vectorizer().transform(docs)
        if "label" in keep:
            vec = self.indexer().transform(vec)
        return vec

    def score_labelled(self, articles: DataFrame) -> DataFrame:
        """:meth:`score` for articles with labels, also those that the classifier never learned."""
        docs = segment_corpus(articles, self.dictionary, self.stopwords, self.settings)
        return self.score(self.vectorizer().transform(docs))

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``prediction``, ``predicted_label`` and ``probability_of_prediction`` (or ``margin``)."""
        from lexiclass.operators.classify import score

        if self.classifier is None:
            raise ValueError("this pipeline has no classifier; train one first")
        scored = score(self.classifier, features)
        return FT.label_decoder(self.labels, "prediction", "predicted_label").transform(scored)

    # -- storage -----------------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> str:
        """Write a new version below ``path``, which loaders see once it is complete."""
        made = partitions.draft(path)
        meta = {
            "settings": asdict(self.settings),
            "labels": self.labels,
            "kind": self.kind,
            "extra": self.extra,
        }
        spark.createDataFrame([(json.dumps(meta, ensure_ascii=False),)], "value string").coalesce(1).write.text(
            f"{made}/settings"
        )
        self.dictionary.select("word", "freq", "tag").write.parquet(f"{made}/dictionary")
        stages = [self.remover(), self.vectorizer(), self.indexer()]
        if self.classifier is not None:
            stages.append(self.classifier)
        PipelineModel(stages=stages).write().save(f"{made}/stages")
        return partitions.publish(spark, made, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StoredPipeline":
        """Read the newest version written by :meth:`save`.

        A folder without any version raises ``FileNotFoundError``.
        """
        try:
            path = partitions.newest(spark, path)
        except FileNotFoundError:
            raise FileNotFoundError(f"no stored pipeline at {path}; run the fitting or training job first") from None
        meta = json.loads(spark.read.text(f"{path}/settings").first()["value"])
        stages = PipelineModel.load(f"{path}/stages").stages
        remover = next(s for s in stages if isinstance(s, StopWordsRemover))
        vec = next(s for s in stages if isinstance(s, CountVectorizerModel))
        clf = next(
            (s for s in stages if isinstance(s, (LogisticRegressionModel, DecisionTreeClassificationModel, LinearSVCModel))),
            None,
        )
        dictionary = spark.read.parquet(f"{path}/dictionary")
        return cls(
            settings=TextSettings(**meta["settings"]),
            labels=list(meta["labels"]),
            terms=list(vec.vocabulary),
            stopwords=list(remover.getStopWords()),
            dictionary=dictionary,
            classifier=clf,
            kind=meta.get("kind"),
            extra=meta.get("extra") or {},
        )

    def with_classifier(self, model, kind: str) -> "StoredPipeline":
        return replace(self, classifier=model, kind=kind)
