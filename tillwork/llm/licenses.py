"""Detect license notices in documents by word-level alignment against templates."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwork.llm.arrays import (
    Batches,
    to_list_array,
    rows_to_batches,
    split_batches,
    offsets,
    concat_ranges,
    iter_rows,
)
from tillwork.llm.corpus import load, select_texts
from tillwork.llm.license_templates import TEMPLATES
from tillwork.llm.patience import align
from tillwork.llm.words import extract_normalized_words
from tillwork.operators.lookup import lookup
from tillwork.sources.scratch import materialize

# Maximum notice length relative to its template, allowing for inserted names and dates.
MAX_SPAN_RATIO = 1.5

_ALIGNMENT_SCHEMA = pa.schema(
    {
        "shape": pa.binary(),
        "license": pa.string(),
        "coverage": pa.float64(),
        "merit": pa.int64(),
        "first": pa.int64(),
        "last": pa.int64(),
    }
)


class _Template(NamedTuple):
    """A template encoded as term IDs. A match requires `needed` terms within `span` words."""

    license: str
    terms: list[int]
    needed: int
    span: int


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching notice and all of its detected licenses."""
    notices_df = scan_licenses(load(spark, data_dir, "documents"))
    license_names = F.array_join(
        F.array_sort(F.array_distinct(F.col("notices")["license"])), ","
    )
    best = F.get("notices", 0)
    return notices_df.select(
        "doc_id",
        *(
            best[name].alias(name)
            for name in ("license", "coverage", "first_word", "last_word")
        ),
        license_names.alias("licenses"),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.85,
) -> DataFrame:
    """Return the license `notices` for each `doc_id`, best match first.

    Each notice has a `license`, a `coverage` and zero-based `first_word` and `last_word`
    positions. Coverage is the fraction of template words matched by patience alignment and is at
    least `min_coverage`. `templates` contains (license, text) pairs. Matching ignores case and
    punctuation, and only the best match per template is reported. Among overlapping notices, the
    highest score (matched words minus missed words) wins, so that one notice is not reported as
    several similar licenses. Ties are broken by license name.

    Null or empty texts have no notices, and empty input returns no rows. See `corpus` for ID
    handling. Only spans containing enough template words are aligned. Duplicate spans, which are
    very common in boilerplate, are aligned once for the whole corpus.
    """
    words = extract_normalized_words(
        pa.array([text for _, text in templates], pa.string())
    )
    encoded_templates = [
        _Template(
            name,
            terms.tolist(),
            math.ceil(min_coverage * n - 1e-9),
            int(MAX_SPAN_RATIO * n),
        )
        for (name, _), terms in zip(
            templates, np.split(words.codes, offsets(words.per_text)[1:])
        )
        if (n := len(terms))
    ]
    texts = select_texts(docs)
    spans = _stretches(texts, words.vocabulary, encoded_templates)
    span_hash = F.unhex(F.md5(F.to_json(F.struct("template", "terms"))))
    spans = materialize(spans.withColumn("shape", span_hash), "license-stretches")
    alignments = _align_to_templates(
        spans.select("shape", "template", "terms").distinct(), encoded_templates
    )

    notice = F.struct(
        (-F.col("merit")).alias("demerit"),
        "license",
        (F.col("start") + F.col("first")).alias("first_word"),
        (F.col("start") + F.col("last")).alias("last_word"),
        "coverage",
    )
    doc_matches = (
        lookup(spans.drop("terms"), alignments, "shape", how="inner")
        .groupBy("doc_id", "template")
        .agg(F.min(notice).alias("notice"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("notice")).alias("rivals"))
    )
    notices = F.coalesce(
        _resolve_overlapping_notices(F.col("rivals")), F.array()
    ).alias("notices")
    return (
        texts.select("doc_id")
        .join(doc_matches, "doc_id", "left")
        .select("doc_id", notices)
    )


def _stretches(
    texts: DataFrame, vocabulary: pa.Array, templates: list[_Template]
) -> DataFrame:
    """Return the candidate spans for each document and `template`.

    `terms` holds the term IDs from word offset `start`, with -1 for words not in the template.
    """

    def extract_spans(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "text"):
            words = extract_normalized_words(chunk["text"])
            terms = (
                pc.index_in(words.vocabulary, vocabulary)
                .fill_null(-1)
                .to_numpy()[words.codes]
            )
            doc_offsets = offsets(words.per_text)
            positions = np.flatnonzero(terms >= 0)
            doc_indices = np.searchsorted(doc_offsets, positions, side="right") - 1
            known_terms = terms[positions]
            for template_id, template in enumerate(templates):
                in_template = np.isin(known_terms, template.terms)
                first_indices, last_indices = _find_candidate_spans(
                    positions[in_template],
                    doc_indices[in_template],
                    known_terms[in_template],
                    template,
                )
                if not first_indices:
                    continue
                span_doc_indices = doc_indices[in_template][first_indices]
                starts = positions[in_template][first_indices]
                lengths = positions[in_template][last_indices] - starts + 1
                span_terms = terms[concat_ranges(starts, lengths)]
                span_terms = np.where(
                    np.isin(span_terms, template.terms), span_terms, -1
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(span_doc_indices),
                        "template": np.full(len(first_indices), template_id),
                        "start": starts - doc_offsets[span_doc_indices],
                        "terms": to_list_array(span_terms, lengths),
                    }
                )

    return texts.mapInArrow(
        extract_spans, "doc_id LONG, template LONG, start LONG, terms ARRAY<INT>"
    )


def _find_candidate_spans(
    positions: np.ndarray,
    doc_indices: np.ndarray,
    terms: np.ndarray,
    template: _Template,
) -> tuple[list[int], list[int]]:
    """Return the first and last indices into `terms` of each span that could match the template.

    A match can omit only a limited number of template words, so it must start with one of the
    first few and contain enough others within its span. This filter has no false negatives.
    """
    max_missing = len(template.terms) - template.needed
    # Add a gap between documents so that a span cannot cross a document boundary.
    padded_positions = positions + doc_indices * template.span
    stops = np.searchsorted(padded_positions, padded_positions + template.span)
    is_candidate = stops - np.arange(len(positions)) >= template.needed
    is_candidate &= np.isin(terms, template.terms[: max_missing + 1])
    template_counts = Counter(template.terms)
    starts = [
        start
        for start in np.flatnonzero(is_candidate).tolist()
        if (Counter(terms[start : stops[start]].tolist()) & template_counts).total()
        >= template.needed
    ]
    return starts, (stops[starts] - 1).tolist()


def _align_to_templates(spans: DataFrame, templates: list[_Template]) -> DataFrame:
    """Align spans to templates, returning scores and word ranges for those with enough coverage."""

    def align_spans(batches: Batches) -> Iterator[tuple]:
        for span_hash, template_id, terms in iter_rows(batches):
            template = templates[template_id]
            positions = [position for position, _ in align(terms, template.terms)]
            if len(positions) >= template.needed:
                coverage = len(positions) / len(template.terms)
                score = 2 * len(positions) - len(template.terms)
                yield span_hash, template.license, coverage, score, positions[
                    0
                ], positions[-1]

    return spans.mapInArrow(
        lambda batches: rows_to_batches(align_spans(batches), _ALIGNMENT_SCHEMA),
        from_arrow_schema(_ALIGNMENT_SCHEMA),
    )


def _resolve_overlapping_notices(candidates: Column) -> Column:
    """Drop notices that overlap a better one. A document has at most one notice per template."""

    def has_no_better_overlap(candidate: Column) -> Column:
        return ~F.exists(
            candidates,
            lambda other: (other < candidate)
            & (other["first_word"] <= candidate["last_word"])
            & (other["last_word"] >= candidate["first_word"]),
        )

    return F.transform(
        F.filter(candidates, has_no_better_overlap),
        lambda notice: notice.dropFields("demerit"),
    )
