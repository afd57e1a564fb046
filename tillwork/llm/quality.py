"""Quality filter that rejects text with unusually high perplexity under a model of trusted text."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.llm.corpus import sample_by_hash, load, select_texts, exclude_documents
from tillwork.llm.kneser_ney import compute_perplexities, train
from tillwork.operators.lookup import broadcast_if_small, lookup
from tillwork.sources.scratch import materialize, workspace

# Number of cross-validation folds for the trusted texts.
FOLDS = 4
# Languages with fewer held-out documents than this use the threshold pooled across all languages.
MIN_HELD_OUT = 20
# Quantiles use a histogram of log perplexities, rounded up, with this many bins per factor of e.
_QUANTILE_RESOLUTION = 1000


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document by its perplexity under a model trained on those labelled as good."""
    labels = load(spark, data_dir, "labels")
    return evaluate_quality(load(spark, data_dir, "documents"), trusted_ids(labels))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the `doc_id` of documents labelled as good and not labelled as toxic."""
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def drop_low_quality(docs: DataFrame, trusted: DataFrame, **options) -> DataFrame:
    """Drop the documents that `evaluate_quality` rejects."""
    return exclude_documents(
        docs, evaluate_quality(docs, trusted, **options).filter(~F.col("kept"))
    )


def evaluate_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = 3,
    quantile: float = 0.95,
    margin: float = 3.0,
    max_training_docs: int | None = None,
    log_prob_stddev: float = 4.0,
    max_echo_share: float = 0.5,
) -> DataFrame:
    """Return each document's `lang`, perplexity metrics, `max_perplexity`, `leeway` and `kept`.

    `trusted` holds the `doc_id` of known good documents. The Kneser-Ney scoring model is trained on
    all of their distinct texts, unless `max_training_docs` is set. A language's `max_perplexity` is
    `margin` times the perplexity `quantile` of all its trusted documents, so the rejection rate
    tracks the proportion of low-quality text. Because a model underestimates perplexity on its
    training data, the quantile is cross-validated over `FOLDS` folds: each text is scored by a
    model trained on the other folds.

    A document is kept if its perplexity is at most that threshold times its `leeway`. The leeway
    allows one standard error of the mean word log probability, given `log_prob_stddev`, so a single
    rare word does not cause a short text to be rejected. A text whose `echo_share` exceeds
    `max_echo_share` is dominated by a few repeated words and is rejected regardless of perplexity.

    Null or blank text has no perplexity and is rejected. A null language uses the threshold pooled
    across all languages. There is no threshold unless at least two folds contain trusted text, and
    with no trusted text at all, every text with words is kept. Ids are handled as described in
    `corpus`; empty input returns no rows.
    """
    texts = select_texts(docs, "lang")
    with workspace(docs.sparkSession, "quality") as checkpoint:
        has_words = F.col("text").rlike(r"\S").alias("has_words")
        doc_index = checkpoint(
            texts.select("doc_id", "lang", has_words, F.xxhash64("text").alias("lot"))
        )
        trusted_docs = doc_index.filter("has_words").join(
            trusted.select("doc_id"), "doc_id", "left_semi"
        )
        trusted_docs = checkpoint(trusted_docs)
        training_docs = trusted_docs.groupBy("lot").agg(F.min("doc_id").alias("doc_id"))
        if max_training_docs is not None:
            training_docs = sample_by_hash(
                training_docs, F.col("lot"), max_training_docs
            )
        training_docs = checkpoint(training_docs)

        if training_docs.isEmpty():
            n_words = (
                F.regexp_count("text", F.lit(r"\S+")).cast("long").alias("n_words")
            )
            metric_names = ("perplexity", "echo_share", "held_out_perplexity")
            null_metrics = dict.fromkeys(metric_names, F.lit(None).cast("double"))
            scores = texts.select("doc_id", n_words).withColumns(null_metrics)
        else:
            training_texts = texts.join(
                broadcast_if_small(training_docs), "doc_id", "left_semi"
            )
            scores = compute_perplexities(
                texts, train(training_texts, order, checkpoint, FOLDS), checkpoint
            )

        held_out = _get_held_out_perplexities(trusted_docs, training_docs, scores)
        perplexity_bin = F.ceil(F.log("perplexity") * _QUANTILE_RESOLUTION).alias(
            "step"
        )
        histogram = checkpoint(held_out.groupBy("lang", perplexity_bin).count())
        pooled = _compute_perplexity_quantiles(
            histogram.withColumn("lang", F.lit("")), quantile
        ).first()
        lang_quantiles = _compute_perplexity_quantiles(histogram, quantile).filter(
            F.col("held_out") >= MIN_HELD_OUT
        )

        baseline = F.coalesce("usual", F.lit(pooled and pooled["usual"]).cast("double"))
        leeway = F.exp(log_prob_stddev / F.sqrt(F.col("n_words") + 1))
        within_threshold = F.col("perplexity") <= margin * baseline * leeway
        passes_checks = F.coalesce(
            within_threshold & (F.col("echo_share") <= max_echo_share), F.lit(True)
        )
        results = lookup(
            doc_index.join(scores, "doc_id"), checkpoint(lang_quantiles), "lang"
        ).select(
            "doc_id",
            "lang",
            "n_words",
            F.when(F.col("has_words"), F.col("perplexity")).alias("perplexity"),
            "echo_share",
            (margin * baseline).alias("max_perplexity"),
            leeway.alias("leeway"),
            (F.col("has_words") & passes_checks).alias("kept"),
        )
        return materialize(results, "quality")


def _get_held_out_perplexities(
    trusted_docs: DataFrame, training_docs: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return each trusted document's `lang` and `perplexity` under a model not trained on its text."""
    training_scores = training_docs.join(scores, "doc_id").select(
        "lot", "held_out_perplexity", F.lit(True).alias("is_learned")
    )
    held_out_perplexity = F.when(F.col("is_learned"), F.col("held_out_perplexity"))
    return (
        lookup(
            trusted_docs.join(scores.select("doc_id", "perplexity"), "doc_id"),
            training_scores,
            "lot",
        )
        .select(
            "lang",
            held_out_perplexity.otherwise(F.col("perplexity")).alias("perplexity"),
        )
        .filter("perplexity IS NOT NULL")
    )


def _compute_perplexity_quantiles(histogram: DataFrame, quantile: float) -> DataFrame:
    """Return each language's document count (`held_out`) and perplexity quantile (`usual`)."""
    lang_window = Window.partitionBy("lang")
    return (
        histogram.withColumn("held_out", F.sum("count").over(lang_window))
        .withColumn("up_to_here", F.sum("count").over(lang_window.orderBy("step")))
        .filter(F.col("up_to_here") >= quantile * F.col("held_out"))
        .groupBy("lang", "held_out")
        .agg(F.exp(F.min("step") / _QUANTILE_RESOLUTION).alias("usual"))
    )
