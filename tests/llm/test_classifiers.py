import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchform.llm import inputs, quality, queries, toxicity
from matchform.llm.supervised import SampleLimit, fit_classifier, fit_sigmoid
from tests.llm.made_up import edge_case_rows, generate_text, table

# Synthetic placeholders for real insults.
INSULTS = ("zorgling", "blatherskite", "quaxhead", "snerdface")


def generate_insulting_text(seed, n_words):
    rng = Random(seed)
    words = generate_text(seed, n_words).split(" ")
    for _ in range(2 + n_words // 50):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def generate_shouting_text(seed, n_words):
    return generate_text(seed, n_words).upper().replace(" ", "!! ")


def create_labelled_docs(spark, positives, negatives):
    texts = [*positives, *negatives]
    labels = [(100 + n, int(n < len(positives))) for n in range(len(texts))]
    return table(spark, enumerate(texts, 100)), spark.createDataFrame(
        labels, "doc_id long, y int"
    )


@pytest.fixture(scope="module")
def quality_classifier(spark):
    good = [generate_text(n, 80) for n in range(60)]
    bad = [generate_shouting_text(n, 80) for n in range(60, 80)]
    bad += [
        f"{generate_text(n, 80)} {generate_shouting_text(-n, 80)}"
        for n in range(80, 100)
    ]
    return quality.fit_quality(*create_labelled_docs(spark, good, bad), "y")


@pytest.fixture(scope="module")
def toxicity_classifier(spark):
    toxic = [generate_insulting_text(n, 150) for n in range(40)]
    non_toxic = [generate_text(n, 150) for n in range(40, 240)]
    return toxicity.fit_toxicity(*create_labelled_docs(spark, toxic, non_toxic), "y")


def holdout_accuracy(spark, data_dir, scores, label_column):
    df = scores.join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id").filter(
        "held_out"
    )
    return df.agg(
        F.avg((F.col("predicted") == F.col(label_column)).cast("int"))
    ).first()[0]


def test_quality_holdout_accuracy(spark, corpus_dir):
    scores = queries.quality_scores(spark, corpus_dir)
    assert holdout_accuracy(spark, corpus_dir, scores, "quality") >= 0.97


def test_toxicity_holdout_accuracy(spark, corpus_dir):
    scores = queries.toxicity_scores(spark, corpus_dir)
    assert holdout_accuracy(spark, corpus_dir, scores, "toxic") >= 0.95


def test_training_labels_exclude_holdout_set(spark, corpus_dir):
    ids = [
        row.doc_id for row in inputs.read_training_labels(spark, corpus_dir).collect()
    ]
    hash_buckets = {zlib.crc32(str(doc_id).encode()) % 5 for doc_id in ids}
    assert hash_buckets == {1, 2, 3, 4}


def test_log_count_ratios_match_hand_computed_values():
    rows = [np.array([0, 1]), np.array([0]), np.array([1, 2, 3])]
    ratios = quality.log_count_ratios(
        rows, np.array([True, True, False]), smoothing=2.0
    )
    assert ratios[:5] == pytest.approx(np.log([3, 1, 1 / 2, 1 / 2, 1]))


def test_coordinate_descent_minimises_hinge_objective():
    rng = np.random.default_rng(0)
    features = rng.random((200, 12)) < 0.4
    ratios = rng.normal(size=12)
    labels = features @ ratios + rng.normal(size=200) > 0
    scaled = features * ratios / np.sqrt(features @ ratios**2 + 1)[:, None]
    design = np.where(labels, 1, -1)[:, None] * np.column_stack([scaled, np.ones(200)])

    def objective(coefs):
        return coefs @ coefs / 2 + np.maximum(1 - design @ coefs, 0).sum()

    rows = [np.flatnonzero(row) for row in features]
    fitted_coefs = np.append(
        *quality.dual_coordinate_descent(rows, ratios, labels, cost=1.0)
    )
    duals = np.zeros(200)
    for _ in range(20_000):
        duals = (duals + 0.004 * (1 - design @ (duals @ design))).clip(0, 1)
    lower_bound = duals.sum() - np.sum((duals @ design) ** 2) / 2
    assert objective(fitted_coefs) == pytest.approx(lower_bound, rel=0.002)


def test_fit_sigmoid_recovers_parameters_from_binned_margins():
    margins = np.tile(np.linspace(-3, 3, 25), 2)
    labels = np.repeat([1, 0], 25)
    probabilities = 1 / (1 + np.exp(1 - 2 * margins))
    counts = 1e6 * np.where(labels, probabilities, 1 - probabilities)
    assert fit_sigmoid(margins, labels, counts) == pytest.approx((2, -1), rel=1e-3)
    assert fit_sigmoid(-margins, labels, counts)[0] == 0


def test_scoring_does_not_truncate_long_texts(toxicity_classifier, quality_classifier):
    long_text = generate_text(1000, 30_000)
    texts = pa.array(
        [
            long_text,
            f"{long_text} {generate_insulting_text(1001, 300)}",
            generate_insulting_text(1002, 20),
        ]
    )
    assert (toxicity_classifier.probabilities(texts) >= 0.5).tolist() == [
        False,
        True,
        True,
    ]
    texts = pa.array(
        [
            generate_text(1003, 200),
            f"{generate_text(1003, 200)} {generate_shouting_text(1004, 3_000)}",
        ]
    )
    assert (quality_classifier.probabilities(texts) >= 0.3).tolist() == [True, False]


def test_windows_cover_text_and_align_to_word_boundaries():
    for n_words, encoded in enumerate(
        toxicity.encode_words(pa.array([generate_text(n, n) for n in range(200)]))
    ):
        windows = toxicity.split_windows(encoded.tobytes())
        assert b"".join(windows) == encoded.tobytes() and len(encoded) == n_words
        assert windows and all(
            len(window) % toxicity.WORD_BYTES == 0 for window in windows
        )


def test_short_insult_is_detected_only_as_whole_word():
    def make_text_with_word(seed, word):
        return f" {word} ".join(generate_text(3 * seed + part, 40) for part in range(3))

    texts = [make_text_with_word(n, "zog") for n in range(30)] + [
        generate_text(-n, 120) for n in range(100, 300)
    ]
    model = toxicity.CompressionModel.fit(pa.array(texts), np.arange(len(texts)) < 30)
    unseen = pa.array(
        [make_text_with_word(500, word) for word in ("ZOG!", "herzog", "zogging")]
    )
    assert (model.margins(unseen) > 1).tolist() == [True, False, False]


@pytest.mark.parametrize("classifier", ["quality_classifier", "toxicity_classifier"])
def test_score_depends_only_on_text(request, classifier, odd_docs, no_docs):
    classifier = request.getfixturevalue(classifier)
    expected = [
        classifier.probabilities(pa.array([text or ""]))[0]
        for _, text in edge_case_rows()
    ]
    assert [row.score for row in classifier.score(odd_docs).collect()] == pytest.approx(
        expected
    )
    assert all(0 < score < 1 for score in expected)
    filtered = classifier.keep(odd_docs, lowest=0.3)
    assert filtered.columns == odd_docs.columns
    assert filtered.collect() == [
        row for row, s in zip(odd_docs.collect(), expected) if s >= 0.3
    ]
    assert classifier.score(no_docs).collect() == []


@pytest.mark.parametrize(
    "learn", [toxicity.CompressionModel.fit, quality.NaiveBayesSvm.fit]
)
@pytest.mark.parametrize(
    "texts", [["", ""], ["a", "b"], ["x" * 300_000, "?"], ["?", "x " * 10**5]]
)
def test_margins_are_finite_for_degenerate_training_texts(learn, texts):
    model = learn(pa.array(texts), np.array([True, False]))
    assert np.isfinite(model.margins(pa.array(texts))).all()


@pytest.mark.parametrize(
    ("fit", "labels", "side"),
    [
        (quality.fit_quality, [], 1),
        (
            toxicity.fit_toxicity,
            [(None, 1), (1, None), (2, 7), (5, 0), (5, 1), (999, 1)],
            0,
        ),
        (quality.fit_quality, [(1, 0), (5, 0), (5, 0)], 0),
    ],
)
def test_score_is_constant_with_fewer_than_two_classes(
    spark, odd_docs, fit, labels, side
):
    classifier = fit(odd_docs, spark.createDataFrame(labels, "doc_id long, y int"), "y")
    (score,) = {row.score for row in classifier.score(odd_docs).collect()}
    assert round(score) == side


def test_training_sample_is_bounded_and_calibration_uses_all_labels(spark):
    class StubModel:
        def __init__(self, texts, labels):
            self.n_ones = int(labels.sum())
            self.n_zeros = int((~labels).sum())

        def margins(self, texts):
            return np.zeros(len(texts))

    docs, labels = create_labelled_docs(spark, ["one"] * 300, ["zero" * 25] * 100)
    classifier = fit_classifier(
        docs, labels, "y", StubModel, SampleLimit(20, 550), usual=0
    )
    assert (classifier.model.n_ones, classifier.model.n_zeros) == (20, 5)
    assert classifier.probabilities(pa.array([""]))[0] == pytest.approx(0.75, abs=0.005)
