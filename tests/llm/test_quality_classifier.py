import numpy as np
import pytest

from fundtally.llm import quality_classifier
from fundtally.llm.labelled import Sample, draw_sample
from fundtally.llm.quality_classifier import ByteNetwork, chunk_text, score_quality
from tests.compare import sort_rows, rows
from tests.llm import corpora


def make_labelled_sample(seeds):
    texts = [
        (corpora.prose if seed % 5 else corpora.junk)(seed, 30 + seed % 200)
        for seed in seeds
    ]
    return Sample(texts, np.array([int(seed % 5 > 0) for seed in seeds], int))


@pytest.fixture(scope="module")
def network():
    return ByteNetwork.fit(make_labelled_sample(range(1000)))


def test_held_out_accuracy(network):
    texts, labels = make_labelled_sample(range(5000, 5500))
    assert (
        np.mean((network.probabilities(map(str.encode, texts)) >= 0.5) == labels)
        >= 0.97
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([0, 1, 1])
    network = ByteNetwork(
        *(
            rng.normal(0, 0.2, x.shape)
            for x in ByteNetwork.fit(make_labelled_sample([]))
        )
    )
    chunks = rng.integers(97, 123, (3, quality_classifier.CHUNK_BYTES), np.uint8)

    def compute_loss():
        probs = network.probabilities(map(bytes, chunks))
        return -np.mean(np.log(np.where(labels, probs, 1 - probs)))

    for layer, grad in zip(network, network.gradient(chunks, labels)):
        max_index = abs(grad).argmax()
        base_loss = compute_loss()
        layer.flat[max_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            grad.flat[max_index], rel=1e-3
        )


@pytest.mark.parametrize("length", [0, 3, 255, 256, 257, 496, 497, 5000])
def test_chunks_cover_every_sliding_window(length):
    text = np.random.default_rng(length).bytes(length)
    width = quality_classifier.FILTER_WIDTH
    chunks = list(chunk_text(text))
    assert all(
        any(text[i : i + width] in chunk for chunk in chunks) for i in range(length + 1)
    )


def test_end_of_long_text_affects_score(network):
    clean_prefix = corpora.prose(1, 3000)
    corrupted_text = f"{clean_prefix} {corpora.junk(1, 30_000)}"
    clean_score, corrupted_score = network.probabilities(
        [clean_prefix.encode(), corrupted_text.encode()]
    )
    assert corrupted_score < 0.5 < clean_score


def test_empty_or_single_class_training_set_gives_constant_score():
    assert ByteNetwork.fit(make_labelled_sample([])).probabilities(
        [b"", b"x"]
    ) == pytest.approx([0.5, 0.5])
    assert ByteNetwork.fit(make_labelled_sample([1, 2])).probabilities(
        [b"x"]
    ) == pytest.approx([0.75])


def test_edge_case_scores_match_single_document_inference(spark, network):
    docs = corpora.make_edge_case_documents()
    scored_df = score_quality(
        corpora.with_conflicting_columns(corpora.make_documents_df(spark, docs)),
        network,
    )
    expected = [
        (doc_id, network.probabilities([(text or "").encode()])[0])
        for doc_id, text, _ in docs
    ]
    assert rows(scored_df) == sort_rows(expected)


def test_sampling_respects_limits_and_skips_conflicting_or_null_labels(spark):
    docs = [(n, f"text {n:03}") for n in range(10, 110)]
    docs += [
        (1, "a"),
        (1, "b"),
        (2, "disputed"),
        (3, "unlabelled"),
        (None, "nameless"),
        (4, None),
    ]
    labels = [(n, n % 2) for n in range(10, 500)]
    labels += [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 0)]
    inputs = corpora.make_documents_df(spark, docs), spark.createDataFrame(
        labels, "doc_id long, label int"
    )
    assert draw_sample(*inputs).texts == ["b", "", *[text for _, text in docs[:100]]]
    assert len(draw_sample(*inputs, max_rows=20).texts) == 20
    assert 72 < sum(map(len, draw_sample(*inputs, max_bytes=80).texts)) <= 80
