"""Toxicity scoring based on the marginals of a conditional random field (CRF) span tagger.

The CRF is trained on term-level labels. When only document labels are available, Spark first finds
cue terms that distinguish toxic documents and weakly labels them in those documents; all terms in a
clean document are labeled clean. Training uses bounded samples. Scoring is one shuffle-free pass.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from flagfall.llm.arrays import interval_mask, offsets_to_row_indices, run_offsets
from flagfall.llm.batches import (
    Columns,
    broadcast,
    to_list_array,
    map_slices,
    to_struct_array,
)
from flagfall.llm.corpus import bind_once
from flagfall.llm.crf import PREFIX_LENGTHS, SpanTagger
from flagfall.llm.words import Terms
from flagfall.operators.joins import lookup_join
from flagfall.sources.workspace import materialize, materialize_with_metrics

_TERM_PATTERN = r"[\p{L}\p{N}]+"
_PASSAGE_TERMS = 24
# Minimum ratio of a cue term's frequency in toxic documents to its frequency in clean ones.
_CUE_RATIO = 15
_FEATURE_COLUMNS = ("peak", "log_mass", "log_terms")
_TAGGED_SCHEMA = (
    f"doc_id long, {', '.join(f'{name} double' for name in _FEATURE_COLUMNS)}, "
    "spans array<struct<start int, end int, probability double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and a logistic regression over features derived from its output."""

    tagger: SpanTagger
    weights: tuple[float, ...]
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_passages: int = 8000,
) -> ToxicityModel:
    """Train a model on the documents labeled 0 or 1 in `labels` (`doc_id`, `toxic`).

    At most `max_documents` per class are sampled by id hash. `max_passages` caps the sample that
    `fit_tagger` draws from them. Null labels and ids are ignored, conflicting labels resolve to
    toxic, and duplicate ids resolve to the lexicographically smallest text. With no labels, every
    text scores below 0.5.
    """
    valid_labels = labels.filter(col("toxic").isin(0, 1) & col("doc_id").isNotNull())
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("toxic")
    )
    sampled_labels = materialize(
        _stratified_sample(valid_labels, col("toxic"), "doc_id", max_documents)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sample = materialize(
        texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    )

    tagger = fit_tagger(_weakly_label_passages(sample), max_passages)
    tagged_docs = _tag_documents(sample, tagger).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    table = (
        tagged_docs.select("doc_id", "toxic", *_FEATURE_COLUMNS)
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.column_stack([table[name].to_numpy() for name in _FEATURE_COLUMNS])
    *weights, bias = _fit_logistic_regression(
        features, table["toxic"].to_numpy()
    ).tolist()
    return ToxicityModel(tagger, tuple(weights), bias)


def fit_tagger(passages: DataFrame, max_passages: int = 8000) -> SpanTagger:
    """Fit the CRF on short passages with `text` and toxic `spans` (`start`, `end`).

    At most `max_passages` with spans and `max_passages` without are sampled by hash.
    """
    passages = passages.select("text", "spans").distinct()
    has_span = coalesce(F.size("spans") > 0, lit(False))
    table = (
        _stratified_sample(passages, has_span, "text", max_passages)
        .toArrow()
        .sort_by("text")
    )
    terms = Terms(table["text"])
    spans = pc.list_flatten(table["spans"])
    base_offsets = terms.text_offsets[pc.list_parent_indices(table["spans"]).to_numpy()]
    starts, ends = (
        base_offsets + pc.struct_field(spans, name).to_numpy()
        for name in ("start", "end")
    )
    start_terms = np.searchsorted(terms.ends, starts, "right")
    end_terms = np.searchsorted(terms.starts, ends)
    return SpanTagger.fit(terms, interval_mask(start_terms, end_terms, len(terms)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1 and the toxic `spans` for each input row.

    A span is a run of terms that each have a toxicity probability above 0.5. It has `start` and
    `end` as zero-based code point offsets, and its maximum `probability`. Scores depend only on the
    text; a null text scores the same as an empty one. Null and duplicate ids are passed through.
    """
    weighted_features = (
        weight * col(name) for weight, name in zip(model.weights, _FEATURE_COLUMNS)
    )
    score = 1 / (1 + exp(-sum(weighted_features, lit(model.bias))))
    return _tag_documents(docs, model.tagger).select(
        "doc_id", score.alias("score"), "spans"
    )


def _stratified_sample(
    df: DataFrame, condition: Column, key: str, size: int
) -> DataFrame:
    """Sample up to `size` rows where `condition` is true and up to `size` where it is false."""
    positives, negatives = (
        df.filter(stratum).orderBy(xxhash64(key), key).limit(size)
        for stratum in (condition, ~condition)
    )
    return positives.unionByName(negatives)


def _weakly_label_passages(sample: DataFrame) -> DataFrame:
    """Split labeled documents into `text` passages, with `spans` on the cue terms of toxic ones."""

    def split_into_passages(terms: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(terms), lit(1)), lit(_PASSAGE_TERMS))
        return transform(starts, lambda start: F.slice(terms, start, _PASSAGE_TERMS))

    def to_span(position: Column) -> Column:
        end = length(array_join(F.slice("terms", 1, position + 1), " "))
        start = end - length(col("terms")[position])
        return struct(start.alias("start"), end.alias("end"))

    def add_context(term: Column, i: Column) -> Column:
        context = xxhash64(get("terms", i - 1), term, get("terms", i + 1))
        return struct(i.alias("position"), term.alias("term"), context.alias("context"))

    terms = regexp_extract_all(lower("text"), lit(_TERM_PATTERN), 0)
    passages = materialize(
        sample.select(
            "doc_id",
            "toxic",
            posexplode(bind_once(terms, split_into_passages)).alias("passage", "terms"),
        )
    )
    occurrences = passages.select(
        "doc_id", "toxic", "passage", inline(transform("terms", add_context))
    )
    cue_positions = lookup_join(
        occurrences.filter("toxic"), _find_cue_terms(occurrences), ["term"]
    )
    cue_positions = cue_positions.groupBy("doc_id", "passage").agg(
        collect_list("position").alias("positions")
    )
    return passages.join(cue_positions, ["doc_id", "passage"], "left").select(
        array_join("terms", " ").alias("text"),
        transform(sort_array("positions"), to_span).alias("spans"),
    )


def _find_cue_terms(occurrences: DataFrame) -> DataFrame:
    """Return each `term` significantly overrepresented in toxic documents, in full or by prefix.

    A term is counted at most once per document and once per context (its adjacent terms), so
    duplicates of a toxic text do not turn all of its rare terms into cues.
    """
    contexts = occurrences.groupBy("term", "toxic", "context").agg(
        F.min("doc_id").alias("doc_id")
    )
    docs_by_term = contexts.select("term", "toxic", "doc_id").distinct().groupBy("term")
    counts, totals = materialize_with_metrics(
        docs_by_term.agg(
            count_if("toxic").alias("bad"), count_if(~col("toxic")).alias("good")
        ),
        all_bad=F.sum("bad"),
        all_good=F.sum("good"),
        terms=F.count("*"),
    )
    toxic_total = totals["all_bad"] or 1
    clean_total = totals["all_good"] or 1
    delimited_term = concat("term", lit(" "))
    stems = array_distinct(
        array(delimited_term, *(left(delimited_term, lit(n)) for n in PREFIX_LENGTHS))
    )
    stemmed = counts.withColumn("stem", explode(stems))

    toxic_count = F.sum("bad")
    clean_count = F.sum("good")

    def partial_log_likelihood_ratio(count: Column, total: int) -> Column:
        expected = (toxic_count + clean_count) * total / (toxic_total + clean_total)
        return zeroifnull(count * log(count / expected))

    is_significant = partial_log_likelihood_ratio(
        toxic_count, toxic_total
    ) + partial_log_likelihood_ratio(clean_count, clean_total) > np.log(
        totals["terms"] + 1
    )
    is_cue = is_significant & (
        toxic_count / toxic_total >= _CUE_RATIO * clean_count / clean_total
    )
    cues = (
        stemmed.groupBy("stem")
        .agg(is_cue.alias("is_cue"))
        .filter("is_cue")
        .select("stem")
    )
    return lookup_join(stemmed, cues, ["stem"]).select("term").distinct()


def _tag_documents(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    # Safe to broadcast: the tagger's size is bounded by its training sample.
    tag_batch = partial(_tag_texts, broadcast(docs.sparkSession, tagger))
    return map_slices(docs.select("doc_id", "text"), tag_batch, _TAGGED_SCHEMA)


def _tag_texts(tagger: Broadcast, docs: pa.RecordBatch) -> Columns:
    terms = Terms(docs["text"])
    probs = tagger.value.marginals(terms)
    doc_indices = offsets_to_row_indices(terms.offsets)
    runs = run_offsets(doc_indices, probs > 0.5)
    run_max_probs = np.maximum.reduceat(probs, runs[:-1])
    doc_max_probs = np.zeros(len(docs))
    np.maximum.at(doc_max_probs, doc_indices[runs[:-1]], run_max_probs)

    toxic_runs = np.flatnonzero(run_max_probs > 0.5)
    first_terms = runs[toxic_runs]
    last_terms = runs[toxic_runs + 1] - 1
    base_offsets = terms.text_offsets[doc_indices[first_terms]]
    spans = to_struct_array(
        start=terms.starts[first_terms] - base_offsets,
        end=terms.ends[last_terms] - base_offsets,
        probability=run_max_probs[toxic_runs],
    )
    return {
        "doc_id": docs["doc_id"],
        "peak": doc_max_probs,
        # Squaring keeps the many small probabilities in a long clean text from accumulating.
        "log_mass": np.log1p(100 * np.bincount(doc_indices, probs**2, len(docs))),
        "log_terms": np.log1p(np.diff(terms.offsets) / 100),
        "spans": to_list_array(spans, np.searchsorted(first_terms, terms.offsets)),
    }


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, l2_penalty: float = 0.3
) -> np.ndarray:
    """Return `[*weights, bias]`, fitted by Newton's method with a prior favoring clean text."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    prior = np.r_[np.zeros(features.shape[1]), -1.0]
    coefficients = np.zeros_like(prior)
    for _ in range(25):
        probs = (1 + np.tanh(design_matrix @ coefficients / 2)) / 2
        gradient = design_matrix.T @ (is_toxic - probs) - l2_penalty * (
            coefficients - prior
        )
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + l2_penalty * np.eye(len(coefficients))
        coefficients += np.linalg.solve(hessian, gradient)
    return coefficients
