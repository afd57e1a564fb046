"""Catalogue coverage and product relevance for search terms.

Products are ranked by BM25; see Robertson and Zaragoza, "The probabilistic relevance framework:
BM25 and beyond" (2009).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.text import tokenize_words
from tillwork.operators.ranking import top_k
from tillwork.sources.feeds import deduplicate_events, is_event_type
from tillwork.sources.scratch import materialize
from tillwork.sources.tables import load

# Standard BM25 defaults: k1 controls term frequency saturation, b controls length normalization.
BM25_K1 = 1.2
BM25_B = 0.75


def search_word_matches(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return each search term with its `k` most relevant products.

    A term that matches no product gets one row with a null product, indicating a catalogue gap.
    """
    searches = load(spark, data_dir, "shop_events").filter(is_event_type("search"))
    search_terms = (
        deduplicate_events(searches, "search_text")
        .select(
            F.explode(F.array_distinct(tokenize_words(F.col("search_text")))).alias(
                "word"
            )
        )
        .groupBy("word")
        .agg(F.count("*").alias("search_count"))
    )
    matches = top_products_per_term(load(spark, data_dir, "products"), k)
    return search_terms.join(matches, "word", "left").fillna({"product_count": 0})


def top_products_per_term(products: DataFrame, k: int) -> DataFrame:
    """Return the `product_count` and top `k` products for each term in titles and blurbs.

    Postings for a frequent term are only counted and reduced to the top `k`, never collected.
    """
    postings = materialize(
        products.select(
            "product_id",
            tokenize_words(F.concat_ws(" ", "title", "blurb")).alias("words"),
        )
        .withColumn("length", F.size("words"))
        .select("product_id", "length", F.explode("words").alias("word"))
        .groupBy("product_id", "length", "word")
        .agg(F.count("*").alias("mentions")),
        "postings",
    )
    catalogue_size = products.count()
    avg_doc_length = postings.agg(F.sum("mentions") / catalogue_size).scalar()
    term_freq = F.col("mentions")
    doc_freq = F.col("product_count")
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * F.col("length") / avg_doc_length)
    idf = F.log1p((catalogue_size - doc_freq + 0.5) / (doc_freq + 0.5))

    weighted = postings.withColumn(
        "weight", term_freq * (BM25_K1 + 1) / (term_freq + length_norm)
    )
    return (
        top_k(weighted, ["word"], [F.desc("weight"), F.asc("product_id")], k)
        .join(postings.groupBy("word").agg(F.count("*").alias("product_count")), "word")
        .select(
            "word",
            doc_freq,
            "place",
            "product_id",
            (idf * F.col("weight")).alias("score"),
        )
    )
