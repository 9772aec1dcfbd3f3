"""Corpus jobs over a folder of crawl tables.

Every function takes a Spark session and the folder holding the tables
(``news_lines``, ``lexicon``, ``custom_words``, ``stopwords`` ...) and returns a
DataFrame; nothing is collected except bounded dictionaries and scalars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiclass.functions import text as T
from lexiclass.operators import features as FT
from lexiclass.operators import ingest as IN
from lexiclass.operators import lexicon as LX
from lexiclass.operators import tokens as TK
from lexiclass.operators.topk import top_k_per_group
from lexiclass.plans.pipeline import TextSettings, segment_corpus, segment_tokens
from lexiclass.session import checkpointed, job_dir
from lexiclass.sources import tables as TB
from lexiclass.sources import partitions

# Per-side caps of the balanced sample: 10000 training and 5000 test articles per label.
SAMPLE_CAPS = {"train": 10000, "test": 5000}


# -- inputs ------------------------------------------------------------------------
def folder_key(folder: str) -> str:
    """A short stable name for a table folder, used to place its job outputs."""
    import hashlib

    return hashlib.md5(folder.encode("utf-8")).hexdigest()[:12]


def news_lines(spark: SparkSession, folder: str) -> DataFrame:
    return TB.read_table(spark, folder, TB.NEWS_LINES)


def articles(spark: SparkSession, folder: str) -> DataFrame:
    """Clean articles with their line's shard and feed."""
    return IN.clean_corpus(news_lines(spark, folder), keep=("line_id", "shard", "feed"))


def training_articles(spark: SparkSession, folder: str) -> DataFrame:
    return articles(spark, folder).where(F.col("shard").startswith("train/"))


def test_articles(spark: SparkSession, folder: str) -> DataFrame:
    return articles(spark, folder).where(F.col("shard").startswith("test/"))


def dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The core lexicon merged with the custom dictionaries."""
    return LX.merge_lexicon(TB.read_table(spark, folder, TB.LEXICON), TB.read_table(spark, folder, TB.CUSTOM_WORDS))


def stopword_list(spark: SparkSession, folder: str) -> list[str]:
    return TK.collect_stopwords(TB.read_table(spark, folder, TB.STOPWORDS))


# -- ingest ------------------------------------------------------------------------
def clean_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled articles: line_id, label, title, time, content."""
    return IN.clean_corpus(news_lines(spark, folder))


def parse_records(spark: SparkSession, folder: str) -> DataFrame:
    return IN.parse_records(news_lines(spark, folder))


def drop_malformed(spark: SparkSession, folder: str) -> DataFrame:
    return IN.drop_malformed(news_lines(spark, folder)).select("line_id", "field_count")


def leaf_category(spark: SparkSession, folder: str) -> DataFrame:
    return IN.leaf_category(IN.parse_records(news_lines(spark, folder))).select("line_id", "leaf")


def rule_labels(spark: SparkSession, folder: str) -> DataFrame:
    parsed = IN.parse_records(news_lines(spark, folder))
    return IN.rule_labels(IN.leaf_category(parsed)).select("line_id", "leaf", "label")


def drop_unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    parsed = IN.parse_records(news_lines(spark, folder))
    return IN.drop_unlabelled(IN.rule_labels(IN.leaf_category(parsed))).select("line_id", "label")


def ingest_news_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Judge every line, write the articles and quarantine tables, return line statuses.

    A rerun publishes new versions of both tables, which replace the earlier ones for
    every reader (nothing is appended or deleted). The returned statuses are read back
    from the written tables, so they show exactly what was stored.
    """
    out = out_dir or job_dir(spark, f"ingest/{folder_key(folder)}")
    return write_ingest(news_lines(spark, folder), f"{out}/articles", f"{out}/quarantine")


def write_ingest(lines: DataFrame, articles_path: str, quarantine_path: str) -> DataFrame:
    """Publish ok lines as a new version of ``articles_path`` and the rest of ``quarantine_path``.

    Judging a line is a narrow projection, so the lines are scanned once for each table.
    """
    spark = lines.sparkSession
    judged = IN.line_status(lines)
    ok = judged.where(F.col("status") == IN.OK).select("line_id", "label", "title", "time", "content", "shard", "feed")
    rest = judged.where(F.col("status") != IN.OK).select("line_id", "status", "shard", "feed", "fetched_at", "value")
    ok_version = partitions.write_version(ok, articles_path)
    rest_version = partitions.write_version(rest, quarantine_path)
    ok = spark.read.parquet(ok_version).select("line_id", F.lit(IN.OK).alias("status"), "label")
    rest = spark.read.parquet(rest_version).select(
        "line_id", "status", F.lit(None).cast("string").alias("label")
    )
    return ok.unionByName(rest)


def hash_split(spark: SparkSession, folder: str) -> DataFrame:
    return IN.hash_split(clean_corpus(spark, folder)).select("line_id", "split")


def per_class_sample(spark: SparkSession, folder: str, caps: dict | None = None) -> DataFrame:
    """At most ``caps[side]`` articles per (side, label), smallest content MD5 first.

    Articles are first counted by the beginning of their MD5. The counts show up to which beginning
    a group's sample can reach, and only articles up to there are ranked.
    """
    caps = caps or SAMPLE_CAPS
    arts = IN.with_side(articles(spark, folder)).select("line_id", "side", "label", T.content_md5(F.col("content")).alias("_md5"))
    arts = arts.withColumn("_start", F.substring("_md5", 1, 4))
    cap = F.coalesce(*(F.when(F.col("side") == s, F.lit(n)) for s, n in caps.items()), F.lit(0))
    counts = arts.groupBy("side", "label", "_start").count()
    before = Window.partitionBy("side", "label").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    reached = counts.withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).where(F.col("_before") < cap)
    last = reached.groupBy("side", "label").agg(F.max("_start").alias("_last"))
    near = arts.join(last, ["side", "label"]).where("_start <= _last")
    order = [F.col("_md5").asc(), F.col("line_id").asc()]
    top = top_k_per_group(near, ["side", "label"], order, max(caps.values()), "line_id")
    return top.where(F.col("rank") <= cap).select("line_id", "side", "label")


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Articles and distinct contents per (side, label), with the share of the side."""
    arts = IN.with_side(articles(spark, folder))
    counts = arts.groupBy("side", "label").agg(
        F.count(F.lit(1)).alias("articles"),
        F.countDistinct(T.content_md5(F.col("content"))).alias("distinct_contents"),
    )
    side_total = F.sum("articles").over(Window.partitionBy("side"))
    return counts.withColumn("share", F.col("articles") / side_total)


def leaf_label_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, distinct raw values and rule label of every category leaf."""
    lines = news_lines(spark, folder)
    parsed = IN.parse_records(lines, keep=("line_id", "value"))
    labelled = IN.rule_labels(IN.leaf_category(parsed))
    return labelled.groupBy("leaf").agg(
        F.first("label").alias("label"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct(F.md5("value")).alias("distinct_values"),
    )


def duplicate_content_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Contents carried by two or more articles.

    Grouping is on the content MD5, so the shuffle carries 32 characters per article
    instead of the whole text; the label and side sets are bounded (a few labels, two
    sides), so a very common content is combined map-side like any other.
    """
    arts = IN.with_side(articles(spark, folder)).withColumn("content_md5", T.content_md5(F.col("content")))
    groups = arts.groupBy("content_md5").agg(
        F.count(F.lit(1)).alias("articles"),
        F.min("line_id").alias("first_line_id"),
        F.size(F.collect_set("label")).cast("int").alias("labels"),
        F.size(F.collect_set("side")).cast("int").alias("sides"),
    )
    return groups.where(F.col("articles") >= 2)


# -- plain tokens ------------------------------------------------------------------
def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return TK.word_count(news_lines(spark, folder))


def top_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return TK.top_by_count(TK.word_count(news_lines(spark, folder)), k, "word")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return TK.tokenize(clean_corpus(spark, folder)).select("line_id", "tokens")


def remove_default_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    toks = TK.tokenize(clean_corpus(spark, folder)).select("line_id", "tokens")
    return TK.remove_stopwords(toks, None, "tokens", "filtered").select("line_id", "filtered")


def stopword_scan(spark: SparkSession, folder: str) -> DataFrame:
    return TK.stopword_entries(TB.read_table(spark, folder, TB.STOPWORDS))


# -- dictionary segmentation ---------------------------------------------------------
def lexicon_merge(spark: SparkSession, folder: str) -> DataFrame:
    return dictionary(spark, folder)


def segment_best_path(spark: SparkSession, folder: str) -> DataFrame:
    return LX.segment(clean_corpus(spark, folder), dictionary(spark, folder), "best_path")


def segment_longest_match(spark: SparkSession, folder: str) -> DataFrame:
    return LX.segment(clean_corpus(spark, folder), dictionary(spark, folder), "longest_match")


def segment_index(spark: SparkSession, folder: str) -> DataFrame:
    d = dictionary(spark, folder)
    stats = LX.dictionary_stats(d)
    toks = LX.segment(clean_corpus(spark, folder), d, "best_path", stats=stats)
    return LX.segment_index(toks, d, stats=stats)


def pos_tag(spark: SparkSession, folder: str) -> DataFrame:
    d = dictionary(spark, folder)
    return LX.pos_tag(LX.segment(clean_corpus(spark, folder), d, "best_path"), d)


def append_pos(spark: SparkSession, folder: str) -> DataFrame:
    d = dictionary(spark, folder)
    return LX.append_pos(LX.segment(clean_corpus(spark, folder), d, "best_path"), d)


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: articles, token occurrences and the share the dictionary does not know."""
    d = dictionary(spark, folder)
    arts = articles(spark, folder)
    toks = LX.segment(arts, d, "best_path", keep=("feed",)).select("line_id", "feed", F.posexplode_outer("tokens").alias("pos", "token"))
    known = d.select(F.col("word").alias("token"), F.col("tag").alias("_tag"))
    unknown = F.col("token").isNotNull() & (F.coalesce("_tag", F.lit(LX.UNKNOWN_TAG)) == LX.UNKNOWN_TAG)
    first = F.coalesce("pos", F.lit(0)) == 0  # an article without tokens has one row, with a null position
    per_feed = toks.join(known, "token", "left").groupBy("feed").agg(
        F.count_if(first).alias("articles"), F.count("token").alias("tokens"), F.count_if(unknown).alias("unknown_tokens")
    )
    share = F.when(F.col("tokens") > 0, F.col("unknown_tokens") / F.col("tokens"))
    return per_feed.withColumn("unknown_share", share)


def _best_path_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return LX.segment(clean_corpus(spark, folder), dictionary(spark, folder), "best_path")


def drop_number_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return TK.drop_number_tokens(_best_path_tokens(spark, folder))


def drop_english_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return TK.drop_english_tokens(_best_path_tokens(spark, folder))


def min_token_length(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    return TK.min_token_length(_best_path_tokens(spark, folder), n)


def min_token_count(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    kept = TK.min_token_count(_best_path_tokens(spark, folder), n)
    return kept.select("line_id", F.size("tokens").cast("int").alias("token_count"))


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    docs = segment_corpus(clean_corpus(spark, folder), dictionary(spark, folder), stopword_list(spark, folder), keep=())
    return docs.select("line_id", "removed")


def attach_tokens(spark: SparkSession, folder: str) -> DataFrame:
    arts = clean_corpus(spark, folder)
    toks = segment_tokens(arts, dictionary(spark, folder), TextSettings())
    return arts.join(toks, "line_id", "inner").select("line_id", "label", "title", "time", "content", "tokens")


def segment_corpus_job(spark: SparkSession, folder: str, settings: TextSettings = TextSettings()) -> DataFrame:
    """line_id, label, tokens, removed for every article that keeps enough tokens."""
    docs = segment_corpus(clean_corpus(spark, folder), dictionary(spark, folder), stopword_list(spark, folder), settings)
    return docs.select("line_id", "label", "tokens", "removed")


def top_words_per_label(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent terms of each label after stop-word removal."""
    docs = segment_corpus_job(spark, folder)
    counts = docs.select("label", F.explode("removed").alias("term")).groupBy("label", "term").agg(
        F.count(F.lit(1)).alias("term_count")
    )
    order = [F.col("term_count").desc(), F.col("term").asc()]
    return top_k_per_group(counts, ["label"], order, k, "term").select("label", "rank", "term", "term_count")


def segment_runs_report(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of Han characters by length, and the candidate spans segmentation looks up in them.

    Run it before segmenting a large crawl: its time grows with the spans.
    """
    han = F.length("word") == F.length(F.regexp_extract("word", r"^\p{IsHan}+", 0))
    longest = dictionary(spark, folder).where(han).agg(F.coalesce(F.max(F.length("word")), F.lit(1)).alias("longest"))
    runs = clean_corpus(spark, folder).select(F.explode(F.regexp_extract_all("content", F.lit(r"\p{IsHan}+"), 0)).alias("run"))
    counts = runs.groupBy(F.length("run").alias("run_length")).agg(F.count("*").alias("runs")).crossJoin(longest)
    n, m = F.col("run_length").cast("long"), F.least("run_length", "longest").cast("long")
    spans = (m * n - (m * (m - 1) / 2).cast("long")) * F.col("runs")
    return counts.select("run_length", "runs", spans.alias("candidate_spans"))


def custom_word_candidates(spark: SparkSession, folder: str, least_count: int = 5) -> DataFrame:
    """Words the dictionary may lack: neighbouring tokens of a Han run that stand together more often than chance.

    ``lift`` is how many times more often the pair occurs than if its tokens were paired at random. Equal
    contents count once. A run's tokens depend on the run alone, so each distinct run is
    segmented once and counts as often as it occurs.
    """
    words = dictionary(spark, folder)
    contents = clean_corpus(spark, folder).select("content").distinct()
    pieces = contents.select(F.explode(T.regex_tokens(F.col("content"), T.PIECE_PATTERN)).alias("run"))
    runs = pieces.where(F.col("run").rlike(T.HAN_RUN_PATTERN) & (F.length("run") > 1)).groupBy("run").agg(F.count("*").alias("n"))
    runs = checkpointed(runs.withColumn("run_id", F.monotonically_increasing_id()))
    tokens = LX.segment(runs, words, "best_path", "run_id", "run", keep=("n",))

    following = F.slice("tokens", 2, F.greatest(F.size("tokens") - 1, F.lit(0)))
    neighbours = F.arrays_zip(F.slice("tokens", 1, F.size(following)).alias("left_token"), following.alias("right_token"))
    pairs = tokens.select("n", F.inline(neighbours)).groupBy("left_token", "right_token").agg(F.sum("n").alias("pair_count"))
    pairs = checkpointed(pairs)
    total = pairs.agg(F.sum("pair_count")).first()[0] or 0
    left = pairs.groupBy("left_token").agg(F.sum("pair_count").cast("double").alias("lefts"))
    right = pairs.groupBy("right_token").agg(F.sum("pair_count").cast("double").alias("rights"))
    often = pairs.where(F.col("pair_count") >= least_count).withColumn("word", F.concat("left_token", "right_token"))
    unknown = often.join(words.select("word"), "word", "left_anti").join(left, "left_token").join(right, "right_token")
    lift = F.col("pair_count") * F.lit(float(total)) / (F.col("lefts") * F.col("rights"))
    return unknown.select("left_token", "right_token", "word", "pair_count", lift.alias("lift"))


def vocabulary_drift(spark: SparkSession, folder: str, k: int = FT.DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Terms that enter or leave the vocabulary from one crawl month to the next.

    Each month's vocabulary is chosen from its own training articles, as for a fit. Many changes
    say that the stored pipeline needs a refit. Months without a vocabulary are skipped.
    """
    arts = IN.clean_corpus(news_lines(spark, folder), keep=("line_id", "shard", "fetched_at"))
    arts = arts.where(F.col("shard").startswith("train/")).withColumn("month", F.trunc(T.utc_day(F.col("fetched_at")), "month"))
    docs = segment_corpus(arts, dictionary(spark, folder), stopword_list(spark, folder), keep=("month",))
    counts = docs.select("month", F.explode("removed").alias("term")).groupBy("month", "term").agg(F.count("*").alias("term_count"))
    order = [F.col("term_count").desc(), F.col("term").asc()]
    chosen = checkpointed(top_k_per_group(counts, ["month"], order, k, "term").where(FT.telling_term()).drop("rank"))
    months = chosen.select("month").distinct().withColumn("previous_month", F.lag("month").over(Window.orderBy("month")))
    months = checkpointed(months.where(F.col("previous_month").isNotNull()))

    def only_in(own: str, other: str, change: str) -> DataFrame:
        mine = chosen.withColumnRenamed("month", own).join(months, own)
        theirs = chosen.select(F.col("month").alias(other), "term")
        alone = mine.join(theirs, [other, "term"], "left_anti")
        return alone.select("month", "previous_month", "term", F.lit(change).alias("change"), "term_count")

    return only_in("month", "previous_month", "entered").unionByName(only_in("previous_month", "month", "left"))


# -- sketches ----------------------------------------------------------------------
def approx_top_words(spark: SparkSession, folder: str, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent terms of the segmented corpus, by a sketch of at most ``tracked`` terms per task.

    Memory doesn't grow with the number of distinct terms; a count is off by at most about the
    number of tokens over ``tracked``.
    """
    terms = segment_corpus_job(spark, folder).select(F.explode("removed").alias("term"))
    top = terms.agg(F.expr(f"approx_top_k(term, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("term"), F.col("count").alias("approx_count"))


def approx_distinct_terms(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct terms of each label."""
    docs = segment_corpus_job(spark, folder)
    terms = docs.select("label", F.explode("removed").alias("term"))
    return terms.groupBy("label").agg(F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms"))


def approx_token_count_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of article length in tokens per label."""
    toks = LX.segment(clean_corpus(spark, folder), dictionary(spark, folder), "best_path", keep=("label",))
    sized = toks.select("label", F.size("tokens").alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    per_label = sized.groupBy("label").agg(F.count(F.lit(1)).alias("articles"), q.alias("_q"))
    return per_label.select(
        "label",
        "articles",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )
