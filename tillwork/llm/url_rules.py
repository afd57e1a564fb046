"""Classify URLs with pattern rules, using a token index to limit the rules tested per URL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm.corpus import load, deduplicate_by_key
from tillwork.operators.lookup import lookup
from tillwork.sources.scratch import materialize

RULES_SCHEMA = "pattern STRING, verdict STRING"
# Allow and block rules that define the scope of the crawl.
CRAWL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[a-zA-Z0-9]+"
# A pattern token is guaranteed to be a complete token of a matching URL only if it is delimited
# on both sides by literal punctuation or the start of the host.
_REQUIRED_TOKEN_PATTERN = "(?<![a-zA-Z0-9*])[a-zA-Z0-9]++(?=[^*])"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each page as allowed or blocked according to the crawl rules."""
    rules = spark.createDataFrame(CRAWL_RULES, RULES_SCHEMA)
    return apply_url_rules(load(spark, data_dir, "pages"), rules)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each `page_id` with its URL's `host` and `path` and the matching `rule` and `verdict`.

    A rule has a `verdict` and a `pattern`, which is split into host and path at the first slash.
    It matches that host and its subdomains, and matches paths by prefix. A `*` matches any
    characters within the host or within the path. Host matching ignores ASCII case. The longest
    matching pattern takes precedence, with ties going to "block" over "allow". If no rule
    matches, `rule` is null and the verdict is `default`.

    A `url` that is null or lacks "://" has an empty host and path. Rules with a null field and
    duplicate rules are ignored. See `corpus` for id handling. Empty input returns no rows.
    """
    urls = deduplicate_by_key(pages.select("page_id", "url"), "page_id", "url")
    url_parts = [
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    ]
    urls = urls.select(
        "page_id", _ascii_lower(url_parts[0]).alias("host"), url_parts[1].alias("path")
    )
    address = F.concat("host", "path")
    # Add the empty token to every URL: it is the join key for rules with no required token.
    token_array = F.array_union(
        F.regexp_extract_all(address, F.lit(_TOKEN_PATTERN), 0), F.array(F.lit(""))
    )
    url_tokens = urls.select(
        "page_id", address.alias("address"), F.explode(token_array).alias("token")
    )

    candidates = lookup(
        url_tokens, index_rules(rules, url_tokens), "token", how="inner"
    )
    priority = F.struct(F.length("rule"), "verdict", "rule")
    best_matches = (
        candidates.filter(F.regexp_like("address", "regex"))
        .groupBy("page_id")
        .agg(F.max(priority).alias("winner"))
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    return urls.join(best_matches, "page_id", "left").select(
        *urls.columns, "winner.rule", verdict
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each `rule`, with its `verdict` and `regex`, by its most selective required `token`.

    That is the token with the fewest rows in `url_tokens`, with ties going to the longest.
    """
    host, path = (F.regexp_extract("pattern", "(?s)([^/]*)(.*)", n) for n in (1, 2))
    host_regex = F.concat(
        F.lit(r"(?s)^(?:[^/]*\.)?"),
        _wildcard_to_regex(_ascii_lower(host), "[^/]*"),
        F.lit("(?![^/])"),
    )
    rules = (
        rules.select("pattern", "verdict")
        .dropna()
        .select(
            F.concat(_ascii_lower(host), path).alias("rule"),
            "verdict",
            F.concat(host_regex, _wildcard_to_regex(path, ".*")).alias("regex"),
        )
    )
    required_token = F.explode_outer(
        F.regexp_extract_all("rule", F.lit(_REQUIRED_TOKEN_PATTERN), 0)
    )
    rule_tokens = materialize(
        rules.withColumn("token", required_token).fillna({"token": ""}), "rule-tokens"
    )
    matched_tokens = lookup(
        url_tokens, rule_tokens.select("token").distinct(), "token", how="left_semi"
    )
    rule_token_counts = lookup(
        rule_tokens, matched_tokens.groupBy("token").count(), "token"
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    index = rule_token_counts.groupBy(*rules.columns).agg(
        F.min_by("token", sort_key).alias("token")
    )
    return materialize(index, "rule-index")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", wildcard_regex)
