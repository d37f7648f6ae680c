import math
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle

from fundtally.llm import shards
from fundtally.llm.shards import Shards, read_frequencies
from fundtally.llm.word_arrays import Words
from tests.compare import rows
from tests.llm import corpora

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def word_hashes(shard):
    return Words(shard.texts).encode()[1]


def words_with_frequencies(shard, messages):
    frequencies = read_frequencies(messages, word_hashes(shard))
    return {"word": Words(shard.texts).values, "frequency": frequencies}


def contents(shard):
    return {
        "shard": [shard.number],
        "ids": [shard.doc_ids.to_pylist()],
        "rows": [shard.rows.sum()],
    }


@pytest.mark.parametrize("most_direct", [999, 4])
def test_each_shard_receives_global_frequencies_for_its_keys(
    spark, monkeypatch, most_direct
):
    monkeypatch.setattr(shards, "MAX_DIRECT_SHARDS", most_direct)
    docs = [
        (n, f"all own{n} pair{n // 2} seventh{n % 7}" * (n < 200)) for n in range(230)
    ]
    corpus = Shards.of(corpora.make_documents_df(spark, docs), shard_bytes=700)
    messages = corpus.frequencies(word_hashes)
    result_df = corpus.map_with(
        messages, words_with_frequencies, "word string, frequency int"
    )
    counts = Counter(word for _, text in docs for word in text.split())
    expected = [
        (word, math.ceil(8 * math.log2(counts[word]))) for word in counts.elements()
    ]
    assert rows(result_df) == sorted(expected)


def test_sharding_distributes_duplicates_and_ignores_row_order(spark):
    docs = [(n, "one text") for n in range(2000)] + [(7, "one text")] * 2000

    def collect_shards(docs, num_partitions):
        corpus = Shards.of(
            corpora.make_documents_df(spark, docs, num_partitions), shard_bytes=15_000
        )
        return rows(corpus.map(contents, "shard int, ids array<long>, rows long"))

    shard_contents = collect_shards(docs, 2)
    assert shard_contents == collect_shards(docs[::-1], 7)
    assert sum(count for _, _, count in shard_contents) == 4000
    assert max(len(ids) for _, ids, _ in shard_contents) < 150
