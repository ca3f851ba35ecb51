"""Test quality rules against reference implementations and the classifier on held-out labels."""

from collections import Counter, defaultdict
from math import log2
from random import Random
from string import punctuation

import numpy as np
import pytest
from pytest import approx

from spokelake.llm.neighbor_classifier import (
    NEUTRAL_SCORE,
    fit_classifier,
    predict_knn_scores,
)
from spokelake.llm.ngram_model import train_model
from spokelake.llm.quality_rules import apply_quality_rules
from tests.builders import table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_rows_with_ids,
    prose,
    collect_records,
    split_words,
)


def noisy(rng, n_words):
    return " ".join(
        word + rng.choice("#$%&") * 3 for word in split_words(prose(rng, n_words))
    )


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    phrase = prose(rng, 9)
    texts = [prose(rng, rng.randint(20, 200)) for _ in range(40)]
    texts += [phrase + prose(rng, n_words) + phrase for n_words in (41, 42)]
    texts += [*EDGE_CASE_TEXTS, prose(rng, 19), noisy(rng, 100), prose(rng, 12_000)]
    texts.append(" | ".join(split_words(prose(rng, 100, "de"))))
    german_rows = [(100 + i, prose(rng, 100, "de"), "de") for i in range(10)]
    return [
        *((*row, "en") for row in make_rows_with_ids(texts)),
        *german_rows,
        (200, noisy(rng, 50), None),
    ]


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        i + offset
        for i, w in enumerate(windows)
        if window_counts[w] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order=5):
        self.order, self.levels = order, []
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for _ in range(order):
            count_of_counts, discounts = Counter(counts.values()), [0, 0.5, 1, 1.5]
            for n in (
                n
                for n in (1, 2, 3)
                if count_of_counts[n] and count_of_counts[1] + count_of_counts[2]
            ):
                scale = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                estimate = (
                    n - (n + 1) * scale * count_of_counts[n + 1] / count_of_counts[n]
                )
                discounts[n] = estimate if 0 < estimate < n else discounts[n]
            context_totals = Counter()
            backoff_mass = Counter()
            discounted_counts = Counter()
            for ngram, count in counts.items():
                context_totals[ngram[:-1]] += count
                backoff_mass[ngram[:-1]] += discounts[min(count, 3)]
                discounted_counts[ngram] = count - discounts[min(count, 3)]
            self.levels.insert(0, (context_totals, backoff_mass, discounted_counts))
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = b"\xff" * (self.order - 1) + (text or "").encode() + b"\xfe"
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram):
        prob = 1 / 256
        for n, (context_totals, backoff_mass, discounted_counts) in enumerate(
            self.levels, 1
        ):
            if total := context_totals[ngram[-n:-1]]:
                prob = (
                    discounted_counts[ngram[-n:]] + backoff_mass[ngram[-n:-1]] * prob
                ) / total
        return prob

    def log2_perplexity(self, text):
        bits = -sum(log2(self.probability(ngram)) for ngram in self.grams(text))
        return bits / (
            sum(1 for word in split_words(text) if word.strip(punctuation)) + 1
        )


def test_reference_model_probabilities_sum_to_one(rows):
    model = ReferenceKneserNey([text for _, text, _ in rows])
    for context in (b"ha h", b"zzth", b"\xff" * 4):
        assert sum(
            model.probability(context + bytes([next_byte])) for next_byte in range(256)
        ) == approx(1)


@pytest.mark.parametrize(
    "broadcast", [1 << 22, 300], ids=["all broadcast", "mostly joined"]
)
def test_metrics_and_perplexities_match_reference(spark, rows, broadcast):
    texts_by_language = defaultdict(list)
    for _, text, language in rows:
        texts_by_language[language].append(text)
    models = {
        language: ReferenceKneserNey(texts)
        for language, texts in texts_by_language.items()
    }

    corpus_df = documents(spark, rows, "lang string")
    results = collect_records(
        apply_quality_rules(corpus_df, max_broadcast_entries=broadcast)
    )
    assert Counter(
        (row["doc_id"], row["text"], row["lang"]) for row in results
    ) == Counter(rows)
    for row in results:
        assert compute_reference_metrics(row["text"]).items() <= row.items()
        expected = models[row["lang"]].log2_perplexity(row["text"])
        assert row["log2_perplexity"] == approx(expected, abs=0.01)
        is_noisy_english = row["n_symbols"] > 0 and row["lang"] == "en"
        assert row["kept"] is not (row["base_failed"] or is_noisy_english)


def test_pretrained_model_rejects_texts_outside_perplexity_band(spark):
    rng = Random(4)
    train_texts = [prose(rng, 300) for _ in range(20)]
    train_df = documents(
        spark, [(*row, "en") for row in enumerate(train_texts)], "lang string"
    )
    low_perplexity_text = " ".join(
        rng.choices(["th", "an", "er", "on", "re", "in"], k=300)
    )
    texts = [
        low_perplexity_text,
        prose(rng, 300, "de"),
        *(prose(rng, 300) for _ in range(20)),
    ]
    eval_df = documents(
        spark, [(*row, "en") for row in enumerate(texts)], "lang string"
    )

    results = collect_records(
        apply_quality_rules(eval_df, model=train_model(train_df, order=3))
    )
    low, high = sorted(
        (row for row in results if not row["kept"]), key=lambda row: row["doc_id"]
    )
    assert (
        low["log2_perplexity"] < low["band_low"] and low["text"] == low_perplexity_text
    )
    assert high["log2_perplexity"] > high["band_high"]
    expected = ReferenceKneserNey(train_texts, order=3).log2_perplexity(high["text"])
    assert high["log2_perplexity"] == approx(expected, abs=0.01)


def test_quality_rules_return_no_rows_for_empty_input(spark):
    assert (
        collect_records(apply_quality_rules(documents(spark, [], "lang string"))) == []
    )


def test_knn_weights_votes_by_similarity_and_includes_ties():
    examples = np.array([[3, 0], [2, 0], [2, 5], [1, 0], [-9, 0]], np.float32)
    vectors = np.array([[1, 0], [0, 1], [0, -1]], np.float32)
    scores = predict_knn_scores(
        vectors, examples, np.array([1, 0, 1, 0, 0]), neighbors=2
    )
    assert scores.tolist() == [5 / 7, 1, NEUTRAL_SCORE]


def test_classifier_predicts_correct_class_for_unlabeled_documents(spark):
    rng = Random(5)
    texts = [
        (noisy if n % 3 == 0 else prose)(rng, rng.randint(30, 300)) for n in range(150)
    ]
    rows = make_rows_with_ids([*texts, *EDGE_CASE_TEXTS, prose(rng, 200_000)])
    label_rows = [(n, int(n % 3 > 0)) for n in range(2, 100)] + [
        (2, 1),
        (3, None),
        (None, 0),
        (999, 0),
    ]
    corpus_df = documents(spark, rows)
    labels_df = table(spark, "doc_id long, quality int", label_rows)

    classifier = fit_classifier(corpus_df, labels_df, max_examples=60)
    assert len(classifier.examples) == 60
    results = collect_records(classifier.score(corpus_df))
    scores = {row["text"]: row["score"] for row in results}
    assert len(results) == len(rows)
    assert all(0 <= row["score"] == scores[row["text"]] <= 1 for row in results)
    assert scores[None] == scores[""]
    assert [scores[text] > 0.5 for text in texts[100:]] == [
        n % 3 > 0 for n in range(100, 150)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, "some text"), (2, None)]], ids=["empty", "unlabelled"]
)
def test_scores_are_neutral_without_training_examples(spark, rows):
    corpus_df = documents(spark, rows)
    classifier = fit_classifier(corpus_df, table(spark, "doc_id long, quality int", []))
    assert [row["score"] for row in collect_records(classifier.score(corpus_df))] == [
        NEUTRAL_SCORE
    ] * len(rows)
