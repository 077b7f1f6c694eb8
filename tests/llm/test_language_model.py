from collections import Counter
from math import log10
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from flagfall.llm.language_model import LanguageModel, ResourceLimits
from flagfall.llm.trigrams import QUANTIZATION_STEP, Smoothing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    tokenize_lowercase,
    generate_text,
    add_duplicate_and_null_ids,
)

END_TOKEN = ""


def extract_trigrams(text):
    tokens = [END_TOKEN, END_TOKEN, *tokenize_lowercase(text), END_TOKEN]
    return [*zip(tokens, tokens[1:], tokens[2:])]


class ReferenceModel:
    """In-memory reference implementation of the trigram language model."""

    def __init__(self, texts):
        trigrams = [trigram for text in texts for trigram in extract_trigrams(text)]
        self.counts = Counter(trigram[i:] for trigram in trigrams for i in range(3))
        self.contexts = Counter(trigram[i:-1] for trigram in trigrams for i in range(3))
        self.words = {trigram[-1] for trigram in trigrams}

    def rest(self, context):
        return 1 - 0.5 * self.contexts[context] / (self.contexts[context] + 10)

    def chance(self, ngram):
        count = self.counts[ngram]
        context_count = self.contexts[ngram[:-1]]
        if len(ngram) == 1:
            return (count + 0.1) / (context_count + 0.1 * (len(self.words) + 1))
        return 0.5 * count / (context_count + 10) + self.rest(ngram[:-1]) * self.chance(
            ngram[1:]
        )

    def steps(self, ngram):
        if len(ngram) == 1 or self.counts[ngram]:
            return round(log10(self.chance(ngram)) / QUANTIZATION_STEP)
        return round(log10(self.rest(ngram[:-1])) / QUANTIZATION_STEP) + self.steps(
            ngram[1:]
        )

    def row(self, doc_id, text):
        trigrams = extract_trigrams(text)
        unigram_score = pytest.approx(
            sum(log10(self.chance(trigram[2:])) for trigram in trigrams)
        )
        in_vocab_count = sum(trigram[2] in self.words for trigram in trigrams)
        score = QUANTIZATION_STEP * sum(map(self.steps, trigrams))
        return (
            doc_id,
            len(trigrams),
            in_vocab_count,
            self.contexts[()],
            unigram_score,
            score,
        )


def made_text(number):
    """Generate a mostly predictable Markov chain of words, about a third of which are "the"."""
    rng, words, state = Random(number), [], 0
    for _ in range(rng.randrange(1, 60)):
        state = state * 7 % 31 + 1 if rng.random() < 0.7 else rng.randrange(40 + number)
        words += [f"w{state}", *rng.choice([["The"], ["the"], [], []])]
    return " ".join(words)


def sort_by_id(rows):
    return sorted(map(tuple, rows), key=lambda row: -1 if row[0] is None else row[0])


@pytest.mark.parametrize(
    "sizes", [ResourceLimits(), ResourceLimits(3000, shard_tokens=250, waves=3)]
)
def test_scores_match_reference_model_regardless_of_resource_limits(
    spark, tmp_path, sizes
):
    rows = add_duplicate_and_null_ids(
        [*enumerate([*map(made_text, range(150)), *EDGE_CASE_TEXTS], 1)]
    )
    rows.append((1000, generate_text("long", 20_000)))
    reference = ReferenceModel(text for doc_id, text in rows if doc_id and doc_id % 5)
    model_dir = str(tmp_path / "model")
    is_training = col("doc_id") % 5 != 0
    _, scores_df = LanguageModel.train_and_score(
        make_documents_df(spark, rows),
        is_training,
        model_dir,
        Smoothing(0.5, 10),
        sizes,
    )
    actual = sort_by_id(scores_df.collect())
    assert actual == sort_by_id(reference.row(*row) for row in rows)
    held_out = [row for row in actual if row[0] in range(5, 151, 5)]
    assert sum(row[5] for row in held_out) > 0.9 * sum(row[4] for row in held_out)

    unseen_rows = [(n, made_text(n)) for n in range(500, 520)]
    reloaded_scores_df = LanguageModel(spark, model_dir).score(
        make_documents_df(spark, unseen_rows), ResourceLimits(waves=1)
    )
    assert sort_by_id(reloaded_scores_df.collect()) == [
        reference.row(*row) for row in unseen_rows
    ]


def test_conditional_probabilities_sum_to_one():
    reference = ReferenceModel(map(made_text, range(50)))
    for context in [
        (END_TOKEN, END_TOKEN),
        ("w1", "the"),
        ("unseen", "w1"),
        ("unseen", "unseen"),
    ]:
        probabilities = (
            reference.chance((*context, word)) for word in [*reference.words, "unseen"]
        )
        assert sum(probabilities) == pytest.approx(1)


@pytest.mark.parametrize(
    "rows", [[], [(1, "a b")]], ids=["no rows", "none to learn from"]
)
def test_empty_training_set_yields_zero_log_probability(spark, rows):
    _, scores_df = LanguageModel.train_and_score(
        make_documents_df(spark, rows), lit(False)
    )
    assert sort_by_id(scores_df.collect()) == [(1, 3, 0, 0, 0.0, 0.0)] * len(rows)
