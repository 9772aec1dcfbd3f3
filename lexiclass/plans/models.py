"""Fitting, storing, applying and comparing classifiers over a folder of crawl tables.

Training jobs read the lines, fit and store on every call. Scoring jobs only load: they never
train, and they fail when nothing is stored. Both take the path of the stored pipeline; by
default it lies in the cluster's shared folder, named after the table folder, so a later
session finds it. The segmented corpus is written once per run, split by directory, because
a fit reads it several times.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.functions import text as T
from lexiclass.operators import classify as CL
from lexiclass.operators import features as FT
from lexiclass.operators import ingest as IN
from lexiclass.operators import metrics as MT
from lexiclass.operators import tokens as TK
from lexiclass.operators.lexicon import DictionaryStats, dictionary_stats
from lexiclass.plans import corpus as CP
from lexiclass.plans.pipeline import SEGMENT_MODES, SPACED, StoredPipeline, TextSettings, segment_corpus, shaped_tokens, split_articles
from lexiclass.session import checkpointed, job_dir
from lexiclass.sources import tables as TB
from lexiclass.sources import partitions

PREVIEW_ROWS = 100

# Binary tasks: name -> (positive label, negative label).
BINARY_TASKS = {
    "domestic_vs_foreign": ("国内", "国际"),
    "culture_vs_entertainment": ("文化", "娱乐"),
}
SVM_VOCAB_SIZE = 15000


def pipeline_dir(spark: SparkSession, folder: str, name: str) -> str:
    """Where the pipeline ``name`` fitted on ``folder`` is stored unless the caller says otherwise."""
    return job_dir(spark, f"pipelines/{CP.folder_key(folder)}/{name}")


# -- corpus ------------------------------------------------------------------------
@dataclass
class Corpus:
    """Segmented articles of both directories, with the inputs they came from."""

    docs: DataFrame  # line_id, label, side, tokens, removed
    dictionary: DataFrame
    stopwords: list[str]
    settings: TextSettings
    labels: DataFrame  # label, label_index, label_count of the training articles
    term_counts: DataFrame  # of the training side

    def side(self, side: str) -> DataFrame:
        return self.docs.where(F.col("side") == side)


def build_corpus(
    spark: SparkSession,
    folder: str,
    settings: TextSettings = TextSettings(),
    labelled: DataFrame | None = None,
    split: dict[str | None, DataFrame] | None = None,
) -> Corpus:
    """Segment ``labelled`` articles (default: the clean corpus) and store the result for later reads.

    ``labelled`` needs ``line_id, label, shard, content``. The stored table is partitioned by side,
    so a fit reads the columns and the side it needs. Labels are counted before short articles are dropped.
    ``split`` holds the articles as each way of segmentation splits them; what is missing there is added and stored.
    """
    arts = IN.with_side(labelled if labelled is not None else CP.articles(spark, folder))
    spaced = settings.segment_mode == SPACED
    d = spark.createDataFrame([], "word string, freq long, tag string") if spaced else CP.dictionary(spark, folder)
    stats = None if spaced else dictionary_stats(d)
    words = CP.stopword_list(spark, folder)
    keep, mode = ("label", "side"), SEGMENT_MODES[settings.segment_mode]
    tokens = split.get(mode) if split is not None else None
    if tokens is None:
        tokens = split_articles(arts, d, settings, stats=stats, keep=keep)
        if split is not None:
            shared = job_dir(spark, "split", unique=True)
            tokens.write.parquet(shared)
            tokens = split[mode] = spark.read.parquet(shared)
    docs = TK.remove_stopwords(shaped_tokens(tokens, d, settings, keep=keep), words, "tokens", "removed")
    at = job_dir(spark, "segmented", unique=True)
    docs.write.partitionBy("side").parquet(at)
    schema = "line_id long, label string, tokens array<string>, removed array<string>, side string"
    docs = spark.read.schema(schema).parquet(at)
    labels = checkpointed(FT.label_index_fit(arts.where(F.col("shard").startswith("train/"))))
    return Corpus(docs, d, words, settings, labels, checkpointed(FT.term_counts(docs.where("side = 'train'"))))


class SettingsCorpora:
    """Segmented corpora for many settings, which share whatever is equal among them.

    Settings that differ in the vocabulary size only get the same corpus, and articles are split once for each way
    of segmentation. ``articles`` replaces the cleaned news lines.
    """

    def __init__(self, spark: SparkSession, folder: str, articles: DataFrame | None = None):
        self.source = spark, folder, articles
        self.corpora: dict[TextSettings, Corpus] = {}
        self.split: dict[str | None, DataFrame] = {}

    def of(self, settings: TextSettings) -> Corpus:
        alike = replace(settings, vocab_size=0)
        if alike not in self.corpora:
            spark, folder, articles = self.source
            self.corpora[alike] = build_corpus(spark, folder, settings, articles, self.split)
        return replace(self.corpora[alike], settings=settings)


@dataclass
class Fitted:
    """A fitted preprocessing pipeline and the corpus it came from."""

    pipeline: StoredPipeline
    corpus: Corpus
    label_mapping: DataFrame
    vocabulary: DataFrame

    def features(self, side: str) -> DataFrame:
        vec = self.pipeline.vectorizer().transform(self.corpus.side(side))
        return self.pipeline.indexer().transform(vec)


def fit_preprocessing(
    spark: SparkSession,
    folder: str,
    settings: TextSettings = TextSettings(),
    corpus: Corpus | None = None,
    articles: DataFrame | None = None,
) -> Fitted:
    """Label dictionary from all training articles, vocabulary from the segmented ones.

    ``articles`` (``line_id, label, shard, content``) replaces the cleaned news lines, and ``corpus`` is what
    was built of them before. The vocabulary is the top ``settings.vocab_size`` terms of the training side, pruned.
    """
    corpus = corpus or build_corpus(spark, folder, settings, articles)
    labels = FT.labels_in_order(corpus.labels)
    vocab = FT.vocabulary_prune(FT.top_terms(corpus.term_counts, settings.vocab_size))
    terms = FT.vocabulary_terms(vocab, settings.vocab_size)
    pipeline = StoredPipeline(settings, labels, terms, corpus.stopwords, corpus.dictionary)
    return Fitted(pipeline, corpus, corpus.labels, vocab)


CLASSIFIERS = {"lr": CL.fit_lr, "dt": CL.fit_dt}


def fit_classifier(
    spark: SparkSession,
    folder: str,
    kind: str,
    settings: TextSettings = TextSettings(),
    model_settings: CL.LRSettings | CL.DTSettings | None = None,
    articles: DataFrame | None = None,
) -> Fitted:
    """Fit preprocessing and a classifier (``kind`` 'lr' or 'dt') on the training side."""
    fitted = fit_preprocessing(spark, folder, settings, articles=articles)
    train = fitted.features("train").select("features", "label_index")
    model = CLASSIFIERS[kind](train, *([model_settings] if model_settings else []))
    return replace(fitted, pipeline=fitted.pipeline.with_classifier(model, kind))


# -- preprocessing jobs ----------------------------------------------------------------
def label_index_fit(spark: SparkSession, folder: str) -> DataFrame:
    return FT.label_index_fit(CP.training_articles(spark, folder))


def label_index_apply(spark: SparkSession, folder: str) -> DataFrame:
    labels = FT.labels_in_order(FT.label_index_fit(CP.training_articles(spark, folder)))
    test = CP.test_articles(spark, folder).select("line_id", "label")
    return FT.label_indexer(labels).transform(test)


def decode_labels(predictions: DataFrame, labels: list[str], prediction_col: str = "prediction") -> DataFrame:
    """Add ``predicted_label`` for a predicted label index."""
    return FT.label_decoder(labels, prediction_col, "predicted_label").transform(predictions)


def vocabulary_top_k(spark: SparkSession, folder: str, k: int = FT.DEFAULT_VOCAB_SIZE) -> DataFrame:
    arts = CP.training_articles(spark, folder)
    docs = segment_corpus(arts, CP.dictionary(spark, folder), CP.stopword_list(spark, folder), keep=())
    return FT.vocabulary_top_k(docs, k)


def vocabulary_prune(spark: SparkSession, folder: str) -> DataFrame:
    return FT.vocabulary_prune(vocabulary_top_k(spark, folder))


def count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    fitted = fit_preprocessing(spark, folder)
    vec = fitted.pipeline.vectorizer().transform(fitted.corpus.docs)
    return FT.sparse_rows(vec, ["line_id"])


def preprocess_fit(
    spark: SparkSession, folder: str, path: str | None = None, settings: TextSettings = TextSettings()
) -> DataFrame:
    """Fit label dictionary and vocabulary on training lines, store them, return training rows."""
    fitted = fit_preprocessing(spark, folder, settings)
    fitted.pipeline.save(spark, path or pipeline_dir(spark, folder, "preprocess"))
    return FT.sparse_rows(fitted.features("train"), ["line_id", "label_index"])


def featurise_side(spark: SparkSession, folder: str, pipeline: StoredPipeline, side: str = "test") -> DataFrame:
    """Featurise one directory's articles with a stored pipeline."""
    return pipeline.featurise(CP.articles(spark, folder).where(F.col("shard").startswith(f"{side}/")))


def preprocess_apply(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Featurise test lines with the dictionaries stored by :func:`preprocess_fit`."""
    pipeline = StoredPipeline.load(spark, path or pipeline_dir(spark, folder, "preprocess"))
    return FT.sparse_rows(featurise_side(spark, folder, pipeline), ["line_id", "label_index"])


def feature_model_save(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Store the label dictionary and vocabulary; return what the folder now holds."""
    path = path or pipeline_dir(spark, folder, "feature_model")
    fit_preprocessing(spark, folder).pipeline.save(spark, path)
    return stored_items(spark, path)


def stored_items(spark: SparkSession, path: str) -> DataFrame:
    """``kind, item_index, item`` rows of the labels and terms stored at ``path``."""
    stored = StoredPipeline.load(spark, path)
    rows = [("label", i, v) for i, v in enumerate(stored.labels)] + [("term", i, v) for i, v in enumerate(stored.terms)]
    return spark.createDataFrame(rows, "kind string, item_index int, item string")


def feature_model_load(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Featurise test lines with the dictionaries stored by :func:`feature_model_save`."""
    pipeline = StoredPipeline.load(spark, path or pipeline_dir(spark, folder, "feature_model"))
    return FT.sparse_rows(featurise_side(spark, folder, pipeline), ["line_id"])


# -- classifiers ----------------------------------------------------------------------
def lr_train(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    p = fit_classifier(spark, folder, "lr").pipeline
    p.save(spark, path or pipeline_dir(spark, folder, "lr"))
    return CL.lr_coefficients(spark, p.classifier, p.labels, p.terms)


def _predictions(pipeline: StoredPipeline, feats: DataFrame) -> DataFrame:
    scored = pipeline.score(feats)
    return scored.select(
        "line_id", "label", "predicted_label", F.col("probability_of_prediction").alias("probability")
    )


def lr_predict(spark: SparkSession, folder: str) -> DataFrame:
    fitted = fit_classifier(spark, folder, "lr")
    return _predictions(fitted.pipeline, fitted.features("test"))


def dt_predict(spark: SparkSession, folder: str) -> DataFrame:
    fitted = fit_classifier(spark, folder, "dt")
    return _predictions(fitted.pipeline, fitted.features("test"))


def dt_train(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    p = fit_classifier(spark, folder, "dt").pipeline
    version = p.save(spark, path or pipeline_dir(spark, folder, "dt"))
    return tree_nodes(spark, f"{version}/stages", p.labels, p.terms)


def tree_nodes(spark: SparkSession, stages_path: str, labels: list[str], terms: list[str]) -> DataFrame:
    """``node_id, depth, term, threshold, predicted_label`` of a stored decision tree.

    Reads the tree's node table from its stored model folder; the node count is bounded
    by the depth limit, so depths are assigned on the driver.
    """
    from pyspark.ml import PipelineModel

    stages = PipelineModel.load(stages_path)
    idx = next(i for i, s in enumerate(stages.stages) if isinstance(s, DecisionTreeClassificationModel))
    data_path = _stage_data_path(spark, stages_path, idx)
    nodes = spark.read.parquet(data_path).select(
        "id", "prediction", "leftChild", "rightChild", F.col("split.featureIndex").alias("fi"),
        F.col("split.leftCategoriesOrThreshold").alias("thr"),
    ).collect()
    by_id = {r["id"]: r for r in nodes}
    children = {c for r in nodes for c in (r["leftChild"], r["rightChild"]) if c >= 0}
    root = next(i for i in by_id if i not in children)
    depth = {root: 0}
    stack = [root]
    while stack:
        n = stack.pop()
        r = by_id[n]
        for c in (r["leftChild"], r["rightChild"]):
            if c >= 0:
                depth[c] = depth[n] + 1
                stack.append(c)
    rows = []
    for i, r in by_id.items():
        leaf = r["leftChild"] < 0
        rows.append(
            (
                int(i),
                depth[i],
                None if leaf else terms[r["fi"]],
                None if leaf else float(r["thr"][0]),
                labels[int(r["prediction"])],
            )
        )
    return spark.createDataFrame(rows, "node_id int, depth int, term string, threshold double, predicted_label string")


def _stage_data_path(spark: SparkSession, stages_path: str, idx: int) -> str:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{stages_path}/stages")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith(f"{idx}_"):
            return f"{st.getPath().toString()}/data"
    raise FileNotFoundError(f"no stage {idx} under {stages_path}")


def _roundtrip(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Score test articles before and after storing and reloading the model."""
    fitted = fit_classifier(spark, folder, kind)
    path = job_dir(spark, f"{kind}_roundtrip", unique=True)
    fitted.pipeline.save(spark, path)
    reloaded = StoredPipeline.load(spark, path)
    feats = fitted.features("test")
    before = fitted.pipeline.score(feats).select("line_id", "predicted_label", F.col("probability").alias("_pb"), "prediction")
    after = reloaded.score(feats).select(
        "line_id", F.col("predicted_label").alias("reloaded_label"), F.col("probability").alias("_pa")
    )
    from pyspark.ml.functions import vector_to_array

    both = before.join(after, "line_id")
    idx = F.col("prediction").cast("int")
    delta = F.abs(vector_to_array("_pb")[idx] - vector_to_array("_pa")[idx])
    return both.select("line_id", "predicted_label", "reloaded_label", delta.alias("probability_delta"))


def lr_model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    return _roundtrip(spark, folder, "lr")


def dt_model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    return _roundtrip(spark, folder, "dt")


def preview(spark: SparkSession, folder: str, predictions: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` predictions with the smallest line_id, next to the article text."""
    content = CP.clean_corpus(spark, folder).select("line_id", "content")
    first = predictions.select("line_id", "label", "predicted_label").orderBy("line_id").limit(n)
    return first.join(content, "line_id").select("line_id", "label", "predicted_label", "content").orderBy("line_id")


def prediction_preview(spark: SparkSession, folder: str) -> DataFrame:
    return preview(spark, folder, lr_predict(spark, folder))


def _train_summary(fitted: Fitted) -> DataFrame:
    p = fitted.pipeline
    train = fitted.features("train")
    scored = p.score(train)
    acc = scored.agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.avg((F.col("predicted_label") == F.col("label")).cast("double")).alias("train_accuracy"),
    )
    return acc.select(
        F.lit(len(p.labels)).cast("int").alias("classes"),
        F.lit(len(p.terms)).cast("int").alias("features"),
        "train_rows",
        "train_accuracy",
    )


def train_classifier(
    spark: SparkSession,
    folder: str,
    kind: str,
    path: str | None = None,
    settings: TextSettings = TextSettings(),
    model_settings: CL.LRSettings | CL.DTSettings | None = None,
    articles: DataFrame | None = None,
) -> DataFrame:
    """Fit on the training lines as they are now and store one reusable pipeline at ``path``.

    Returns ``classes, features, train_rows, train_accuracy``. ``articles`` replaces the cleaned
    news lines by any labelled texts (``line_id, label, shard, content``).
    """
    fitted = fit_classifier(spark, folder, kind, settings, model_settings, articles)
    fitted.pipeline.save(spark, path or pipeline_dir(spark, folder, kind))
    return _train_summary(fitted)


def train_on_table(
    spark: SparkSession,
    folder: str,
    table: DataFrame,
    path: str,
    settings: TextSettings = TextSettings(segment_mode=SPACED),
    model_settings: CL.LRSettings | None = None,
) -> DataFrame:
    """Train on any ``label, content`` table, store the pipeline at ``path`` and judge it on held-out texts.

    Rows with a null label or content are left out. A hash of the content decides the side, so copies
    of a text stay together. ``folder`` holds the stop words. A test label that training never
    saw counts as a wrong prediction.
    """
    texts = table.select("label", "content").na.drop()
    texts = texts.withColumn("line_id", F.monotonically_increasing_id())
    texts = texts.withColumn("shard", F.concat(T.hash_split(F.col("content")), F.lit("/")))
    fitted = fit_classifier(spark, folder, "lr", settings, model_settings, texts)
    pipeline = fitted.pipeline
    pipeline.save(spark, path)
    tests = pipeline.score(pipeline.vectorizer().transform(fitted.corpus.side("test")))
    return _evaluate(tests).select(
        F.lit(len(pipeline.labels)).alias("classes"),
        F.lit(len(pipeline.terms)).alias("features"),
        F.lit(fitted.corpus.side("train").count()).alias("train_rows"),
        "test_rows",
        "weighted_precision",
        "weighted_recall",
        "weighted_f1",
    )


def train_language_classifier(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """:func:`train_on_table` with the ``documents`` of ``folder`` and their language as label."""
    docs = TB.read_table(spark, folder, "documents").select(F.col("lang").alias("label"), F.col("text").alias("content"))
    return train_on_table(spark, folder, docs, path or pipeline_dir(spark, folder, "language"))


def train_lr_classifier(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    return train_classifier(spark, folder, "lr", path)


def train_dt_classifier(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    return train_classifier(spark, folder, "dt", path)


def predict_and_evaluate(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Load a stored pipeline, score test lines, show a preview and report weighted metrics."""
    pipeline = StoredPipeline.load(spark, path)
    scored = pipeline.score(featurise_side(spark, folder, pipeline))
    scored = checkpointed(scored.select("line_id", "label", "predicted_label"))
    preview(spark, folder, scored).show(PREVIEW_ROWS, truncate=80)
    return _evaluate(scored)


def _evaluate(scored: DataFrame) -> DataFrame:
    with_group = scored.withColumn("_g", F.lit(1))
    m = MT.evaluate_pairs(with_group, ["_g"], "label", "predicted_label")
    return m.select(
        F.col("n").alias("test_rows"), "weighted_precision", "weighted_recall", "weighted_f1"
    )


def lr_predict_and_evaluate(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    return predict_and_evaluate(spark, folder, path or pipeline_dir(spark, folder, "lr"))


def dt_predict_and_evaluate(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    return predict_and_evaluate(spark, folder, path or pipeline_dir(spark, folder, "dt"))


def compare_models(
    spark: SparkSession, folder: str, lr_path: str | None = None, dt_path: str | None = None
) -> DataFrame:
    """Score the same test lines with the stored LR and DT pipelines.

    Lines are featurised once when both pipelines hold the same dictionaries.
    """
    lr = StoredPipeline.load(spark, lr_path or pipeline_dir(spark, folder, "lr"))
    dt = StoredPipeline.load(spark, dt_path or pipeline_dir(spark, folder, "dt"))
    feats = checkpointed(featurise_side(spark, folder, lr).select("line_id", "label", "features"))
    same = (dt.terms, dt.labels, dt.settings) == (lr.terms, lr.labels, lr.settings)
    feats_dt = feats if same else featurise_side(spark, folder, dt)
    rows = [_evaluate(p.score(f)).select(F.lit(n).alias("model"), "*") for n, p, f in (("lr", lr, feats), ("dt", dt, feats_dt))]
    return rows[0].unionByName(rows[1])


def confusion_by_feed(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Per feed and label, how many test articles the stored LR pipeline gets wrong.

    A feed with a high share has category paths that mislead the keyword rules.
    """
    pipeline = StoredPipeline.load(spark, path or pipeline_dir(spark, folder, "lr"))
    tests = CP.articles(spark, folder).where(F.col("shard").startswith("test/"))
    scored = pipeline.score(pipeline.featurise(tests, keep=("label", "feed")))
    wrong = F.sum((F.col("label") != F.col("predicted_label")).cast("long"))
    counts = scored.groupBy("feed", "label").agg(F.count("*").alias("test_articles"), wrong.alias("misclassified"))
    return counts.withColumn("misclassified_share", F.col("misclassified") / F.col("test_articles"))


def score_articles(pipeline: StoredPipeline, lines: DataFrame, stats: DictionaryStats | None = None) -> DataFrame:
    """Predictions for every line with a category leaf, labelled or not."""
    parsed = IN.leaf_category(IN.parse_records(lines)).select("line_id", "content")
    feats = pipeline.featurise(parsed, keep=(), stats=stats)
    scored = pipeline.score(feats)
    return scored.select("line_id", "predicted_label", F.col("probability_of_prediction").alias("probability"))


def score_unlabelled_articles(
    spark: SparkSession, folder: str, out_path: str | None = None, path: str | None = None
) -> DataFrame:
    """Score every parseable line with the stored LR pipeline and publish the predictions.

    Each run adds a ``version`` to the predictions table. Readers take the newest, so a rerun
    replaces the earlier predictions without deleting them.
    """
    pipeline = StoredPipeline.load(spark, path or pipeline_dir(spark, folder, "lr"))
    out = out_path or job_dir(spark, f"predictions/{CP.folder_key(folder)}")
    return spark.read.parquet(partitions.write_version(score_articles(pipeline, CP.news_lines(spark, folder)), out))


# -- sweeps and binary tasks -------------------------------------------------------------
def _settings_rows(spark: SparkSession, folder: str):
    """All settings rows, one at a time: each of them is a training run of its own."""
    return TB.read_table(spark, folder, TB.RUN_SETTINGS).orderBy("setting_id").toLocalIterator()


def _text_settings(row) -> TextSettings:
    return TextSettings(
        segment_mode=row["segment_mode"],
        del_num=bool(row["del_num"]),
        del_en=bool(row["del_en"]),
        min_term_len=int(row["min_term_len"]),
        min_term_num=int(row["min_term_num"]),
        add_nature=bool(row["add_nature"]),
        vocab_size=int(row["vocab_size"]),
    )


def vocabulary_size_sweep(spark: SparkSession, folder: str, setting_ids=(2, 3, 4)) -> DataFrame:
    """LR test accuracy for several vocabulary sizes.

    Settings rows that share their segmentation and filters share one segmented corpus;
    only the vocabulary and the model are refitted per row.
    """
    rows = [r for r in _settings_rows(spark, folder) if r["setting_id"] in set(setting_ids)]
    corpora = SettingsCorpora(spark, folder)
    out = []
    for r in rows:
        ts = _text_settings(r)
        fitted = fit_preprocessing(spark, folder, ts, corpora.of(ts))
        model = CL.fit_lr(fitted.features("train").select("features", "label_index"), _lr_settings(r))
        p = fitted.pipeline.with_classifier(model, "lr")
        scored = p.score(fitted.features("test"))
        acc = scored.agg(F.avg((F.col("predicted_label") == F.col("label")).cast("double")).alias("a")).first()["a"]
        out.append((int(r["setting_id"]), int(r["vocab_size"]), len(p.terms), float(acc) if acc is not None else None))
    return spark.createDataFrame(out, "setting_id int, vocab_size int, features int, accuracy double")


def _lr_settings(r) -> CL.LRSettings:
    return CL.LRSettings(
        max_iter=int(r["max_iter"]), reg_param=float(r["reg_param"]), elastic_net_param=float(r["elastic_net_param"]), tol=float(r["tol"])
    )


def _dt_settings(r) -> CL.DTSettings:
    return CL.DTSettings(max_depth=int(r["max_depth"]), min_info_gain=float(r["min_info_gain"] or 0.0))


def _svm_settings(r) -> CL.SVMSettings:
    return CL.SVMSettings(max_iter=int(r["max_iter"]), reg_param=float(r["reg_param"]), tol=float(r["tol"]))


def binary_task_articles(spark: SparkSession, folder: str, task: str) -> DataFrame:
    """``line_id, label, shard, content`` of a binary task (label is the class name)."""
    pos, neg = BINARY_TASKS[task]
    parsed = IN.leaf_category(IN.parse_records(CP.news_lines(spark, folder), keep=("line_id", "shard")))
    if task == "domestic_vs_foreign":
        positive = F.col("leaf") == pos
    else:
        parsed = IN.rule_labels(parsed).withColumnRenamed("label", "_rule")
        positive = F.col("_rule") == pos
    label = F.when(positive, F.lit(pos)).when(F.col("leaf") == neg, F.lit(neg))
    return parsed.withColumn("label", label).where(F.col("label").isNotNull()).select("line_id", "label", "shard", "content")


def fit_binary(spark: SparkSession, folder: str, task: str, settings: TextSettings | None = None, svm: CL.SVMSettings = CL.SVMSettings()):
    """Featurise a binary task, fit a linear SVM; returns (pipeline, fitted, test features)."""
    pos, neg = BINARY_TASKS[task]
    ts = settings or TextSettings(vocab_size=SVM_VOCAB_SIZE)
    arts = binary_task_articles(spark, folder, task)
    fitted = fit_preprocessing(spark, folder, ts, articles=arts)
    # Class 1.0 is the positive label, whatever the class sizes are.
    pipeline = replace(fitted.pipeline, labels=[neg, pos])
    fitted = replace(fitted, pipeline=pipeline)
    model = CL.fit_svm(fitted.features("train").select("features", "label_index"), svm)
    return fitted.pipeline.with_classifier(model, "svm"), fitted


def svm_train_predict(spark: SparkSession, folder: str) -> DataFrame:
    pipeline, fitted = fit_binary(spark, folder, "domestic_vs_foreign")
    scored = pipeline.score(fitted.features("test"))
    return scored.select(
        "line_id", F.col("label").alias("actual"), F.col("predicted_label").alias("predicted"), "margin"
    )


def svm_binary_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    out = None
    for task, (pos, _neg) in BINARY_TASKS.items():
        pipeline, fitted = fit_binary(spark, folder, task)
        scored = pipeline.score(fitted.features("test")).withColumn("is_positive", F.col("label") == pos)
        auc = MT.area_under_roc(scored.withColumn("task", F.lit(task)), ["task"], "margin", "is_positive")
        rows = fitted.corpus.docs.groupBy().agg(
            F.sum(F.when(F.col("side") == "train", 1).otherwise(0)).cast("bigint").alias("train_rows"),
            F.sum(F.when(F.col("side") == "test", 1).otherwise(0)).cast("bigint").alias("test_rows"),
        )
        row = rows.withColumn("task", F.lit(task)).join(auc.select("task", "area_under_roc"), "task", "left")
        out = row if out is None else out.unionByName(row)
    return out


def settings_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Run every stored settings row end to end; weighted F1 on the test side."""
    out = []
    corpora = SettingsCorpora(spark, folder)
    for r in _settings_rows(spark, folder):
        ts = _text_settings(r)
        kind = r["classifier"]
        if kind == "svm":
            pipeline, fitted = fit_binary(spark, folder, "domestic_vs_foreign", ts, _svm_settings(r))
        else:
            fitted = fit_preprocessing(spark, folder, ts, corpora.of(ts))
            train = fitted.features("train").select("features", "label_index")
            model = CL.fit_lr(train, _lr_settings(r)) if kind == "lr" else CL.fit_dt(train, _dt_settings(r))
            pipeline = fitted.pipeline.with_classifier(model, kind)
        scored = pipeline.score(fitted.features("test"))
        m = _evaluate(scored).first()
        out.append((int(r["setting_id"]), kind, len(pipeline.terms), int(m["test_rows"]) if m else 0, float(m["weighted_f1"]) if m else None))
    return spark.createDataFrame(out, "setting_id int, classifier string, features int, test_rows bigint, weighted_f1 double")

