"""Tests for training word vectors and using them to embed texts."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from pagetrail.functions.vectors import pack_arrays, to_lists, to_matrix
from pagetrail.operators.layout import partition_keys
from pagetrail.operators.learning import cooccurrence, reduction, shards, token_vectors
from pagetrail.operators.learning.cooccurrence import context_counts, token_ids
from pagetrail.operators.learning.skipgram import (
    SkipGramConfig,
    Training,
    learn_word_vectors,
)
from pagetrail.operators.learning.token_vectors import TokenVectors
from pagetrail.operators.learning.topics import TopicModel
from pagetrail.session import temporary_settings
from pagetrail.sources import schemas
from pagetrail.streaming.launch import read_parquet_stream
from pagetrail.streaming.revisions import RevisionTopics
from tests.corpus import (
    cosine_similarity,
    mean_vector,
    themed_articles,
    collect_vectors,
)
from tests.support import (
    as_rows,
    assert_rows,
    frame,
    get_physical_plan,
    revision,
    split_tokens,
)


@pytest.fixture
def in_small_pieces(spark, monkeypatch):
    """Force each key's rows to span multiple Arrow batches and go through salted pre-aggregation."""
    monkeypatch.setattr(reduction, "TASKS_PER_SALT", 3)
    monkeypatch.setattr(cooccurrence, "_TEXT_BYTES_AT_ONCE", 1000)
    monkeypatch.setattr(cooccurrence, "CONTEXTS_PER_PIECE", 8)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        yield


def brute_force_cooccurrences(texts: list[tuple[str, int]], window: int) -> Counter:
    counts = Counter()
    for text, weight in texts:
        tokens = split_tokens(text)
        for distance in range(1, window + 1):
            for pair in zip(tokens, tokens[distance:]):
                for token, context in (pair, pair[::-1]):
                    counts[token, context] += weight * (window + 1 - distance)
    return counts


def test_context_counts_match_brute_force(spark, in_small_pieces):
    texts = [(text, 1 + int(page_id) % 3) for page_id, text, _ in themed_articles()]
    vocabulary = sorted({token for text, _ in texts for token in split_tokens(text)})
    common_tokens = spark.sparkContext.broadcast(pa.array(vocabulary[::2]))
    token_by_id = dict(
        zip(token_ids(pa.array(vocabulary), common_tokens.value).tolist(), vocabulary)
    )
    rows = as_rows(
        context_counts(
            frame(spark, texts, "text string, weight bigint"), 3, common_tokens
        )
    )

    pair_counts = [
        (
            (token_by_id[token_id], token_by_id[piece if piece < 0 else context_id]),
            count,
        )
        for token_id, piece, contexts, counts in rows
        for context_id, count in zip(contexts, counts)
        if count
    ]
    assert sorted(pair_counts) == sorted(
        brute_force_cooccurrences(texts, window=3).items()
    )
    assert (
        sorted(token_by_id[token_id] for token_id, piece, *_ in rows if piece == 0)
        == vocabulary
    )
    assert (
        max(len(contexts) for _, _, contexts, _ in rows)
        == cooccurrence.CONTEXTS_PER_PIECE
    )


@pytest.mark.parametrize(
    "weight", [1, 2**20, 2**50], ids=["32 bits", "64 bits", "wider"]
)
def test_pair_sums_are_exact_at_any_bit_width(weight):
    rng = np.random.default_rng(0)
    expected = Counter()
    high_bits = rng.integers(9, size=500) << 20
    low_bits = rng.integers(2**20 - 9, 2**20, (3, 500), np.uint32)
    counts = weight * rng.integers(6, size=low_bits.shape)
    for pair_key, count in zip((high_bits | low_bits).flat, counts.flat):
        expected[pair_key] += count
    assert list(zip(*cooccurrence._sum_pairs(high_bits, low_bits, counts))) == sorted(
        expected.items()
    )


def test_vectors_are_summed_per_key(spark, in_small_pieces):
    rows = [("hot", [1.0, 0.5])] * 50 + [(None, [2.0, 0.0])] * 7 + [("", [0.0, -1.0])]
    sums_df = reduction.sum_vectors(
        frame(spark, rows, "key string, vector array<float>"), "key", 2
    )
    assert_rows(
        sums_df, [("hot", [50.0, 25.0]), (None, [14.0, 0.0]), ("", [0.0, -1.0])]
    )


def test_wide_rows_are_combined_in_batches_of_bounded_size():
    batch = pa.record_batch(
        {"key": np.arange(6000) // 7, "vector": to_lists(np.ones((6000, 500)))}
    )
    chunk_sizes = []

    def spy_add_vectors(chunk):
        chunk_sizes.append(chunk.nbytes)
        return reduction.add_vectors(chunk, 500)

    sums = pa.Table.from_batches(reduction._combine_sorted([batch], spy_add_vectors))
    assert max(chunk_sizes) < 1.1 * reduction.BATCH_BYTES < batch.nbytes
    assert to_matrix(sums["vector"], 500)[:, -1].tolist() == [7] * 857 + [1]


def test_every_corpus_token_gets_a_vector(corpus_words):
    occurrences = Counter(
        token for _, text, _ in themed_articles() for token in split_tokens(text)
    )
    assert {"", "finale", "one"} <= set(occurrences)
    assert_rows(corpus_words.table.select("token", "occurrences"), occurrences.items())
    for vector in collect_vectors(corpus_words.table).values():
        assert len(vector) == 100 and np.isfinite(vector).all() and vector.any()


def test_same_theme_words_have_high_similarity(corpus_words):
    vectors = collect_vectors(corpus_words.table)
    assert (
        cosine_similarity(vectors["m1"], vectors["music"])
        > 0.9
        > 0.5
        > cosine_similarity(vectors["m1"], vectors["science"])
    )


def test_words_without_shared_context_have_low_similarity(spark):
    contexts = [f"c{i}" for i in range(1100)]
    texts = [(f"filler{context} {context}",) for context in contexts] + [
        ("alpha c0",),
        ("beta c517",),
    ] * 50
    vectors = collect_vectors(
        learn_word_vectors(
            frame(spark, texts + [("gamma c0",)] * 50, "text string")
        ).table
    )
    assert abs(cosine_similarity(vectors["alpha"], vectors["beta"])) < 0.3
    assert cosine_similarity(vectors["alpha"], vectors["gamma"]) > 0.99


def test_training_converges_only_when_loss_plateaus(corpus):
    config = SkipGramConfig(dimensions=4)
    with Training(corpus.selectExpr("text", "1L AS weight"), config) as training:
        while not training.has_converged():
            training.improve()
        num_steps = len(training.losses)
        for _ in range(4):
            training.improve()
    initial_loss, *_, final_loss = losses = training.losses
    assert all(current <= previous + 1e-6 for previous, current in pairwise(losses))
    assert initial_loss == pytest.approx(np.log(6) + 5 * np.log(1.2))
    assert (
        losses[num_steps] - final_loss
        < 3 * config.tolerance * final_loss
        < losses[2] - final_loss
    )


def test_join_and_broadcast_training_give_same_result(corpus, monkeypatch):
    def train_three_steps(broadcast_bytes: int) -> tuple[list[float], dict]:
        config = SkipGramConfig(dimensions=4, broadcast_bytes=broadcast_bytes)
        with Training(corpus.selectExpr("text", "1L AS weight"), config) as training:
            for _ in range(3):
                training.improve()
            return training.losses, collect_vectors(training.vectors())

    broadcast_losses, expected = train_three_steps(10**6)
    monkeypatch.setattr(cooccurrence, "CONTEXTS_PER_PIECE", 8)
    joined_losses, actual = train_three_steps(500)
    assert (
        joined_losses == pytest.approx(broadcast_losses, rel=1e-5)
        and actual.keys() == expected.keys()
    )
    assert all(
        np.allclose(actual[token], expected[token], atol=1e-3) for token in expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 150], ids=["all hashed", "some ranked"])
def test_hashed_and_ranked_token_ids_give_same_result(
    corpus, monkeypatch, broadcast_bytes
):
    def train_two_steps(broadcast_bytes: int) -> tuple[list[float], dict]:
        config = SkipGramConfig(dimensions=4, broadcast_bytes=broadcast_bytes)
        with Training(
            corpus.selectExpr("text", "1L + length(text) % 3 AS weight"), config
        ) as training:
            training.improve()
            training.improve()
            return training.losses, collect_vectors(training.vectors())

    broadcast_losses, expected = train_two_steps(10**6)
    monkeypatch.setattr(shards, "TOKENS_PER_SHARD", 4)
    sharded_losses, actual = train_two_steps(broadcast_bytes)
    assert (
        sharded_losses == pytest.approx(broadcast_losses, rel=1e-5)
        and actual.keys() == expected.keys()
    )
    assert all(
        np.allclose(actual[token], expected[token], atol=1e-3) for token in expected
    )


def test_rare_vectors_are_sent_once_per_shard_without_shuffling_counts(spark):
    texts_df = spark.range(2000).selectExpr(
        "concat('a', id % 200, ' b', id DIV 200) AS text", "1L AS weight"
    )
    with Training(
        texts_df, SkipGramConfig(dimensions=4, broadcast_bytes=0)
    ) as training:
        training.improve()
        id_shard_pairs = as_rows(training._older.delivered.select("id", "shard"))
        assert (
            len(dict(id_shard_pairs)) == 210
            and len(id_shard_pairs) == len(set(id_shard_pairs)) < 4000
        )
        training._newer.deliver(training._shards)
        assert "ENSURE_REQUIREMENTS" not in get_physical_plan(training._rare_stepped())


def test_training_step_collects_common_vectors_only_once(spark, monkeypatch):
    texts_df = spark.range(400).selectExpr(
        "concat('w', id, ' w', id % 7) AS text", "1L AS weight"
    )
    config = SkipGramConfig(broadcast_bytes=100_000)
    to_arrow = type(texts_df).toArrow
    collected_tables = []

    def spy_to_arrow(df):
        collected_tables.append(to_arrow(df))
        return collected_tables[-1]

    with Training(texts_df.union(texts_df.limit(200)), config) as training:
        monkeypatch.setattr(type(texts_df), "toArrow", spy_to_arrow)
        training.improve()
    assert (
        collected_tables
        and sum(
            table.nbytes for table in collected_tables if "id" in table.column_names
        )
        == 0
    )


def test_multi_block_training_matches_single_block_without_extra_collects(
    corpus, monkeypatch
):
    texts_df = corpus.selectExpr("text", "1L AS weight")
    to_arrow = type(corpus).toArrow
    collected_tables = []

    def spy_to_arrow(df):
        collected_tables.append(to_arrow(df))
        return collected_tables[-1]

    with Training(texts_df, SkipGramConfig(dimensions=4)) as baseline:
        for _ in range(3):
            baseline.improve()
        expected = collect_vectors(baseline.vectors())
    monkeypatch.setattr(shards, "TOKENS_PER_BLOCK", 7)
    with Training(
        texts_df, SkipGramConfig(dimensions=4, broadcast_bytes=500)
    ) as training:
        assert training._shards.common > 14 and training._shards.common % 7
        monkeypatch.setattr(type(texts_df), "toArrow", spy_to_arrow)
        for _ in range(3):
            training.improve()
        assert [table.column_names for table in collected_tables] == [
            ["position", "vector"]
        ] * 3
        training._newer.deliver(training._shards)
        attraction_df = frame(
            corpus.sparkSession, [(0, b"")], "id bigint, vector binary"
        )
        assert "ENSURE_REQUIREMENTS" not in get_physical_plan(
            training._common_stepped(attraction_df)
        )
        assert training.vectors().count() == len(expected)
        actual = collect_vectors(training.vectors())
    assert training.losses == pytest.approx(baseline.losses, rel=1e-5)
    assert all(
        np.allclose(actual[token], expected[token], atol=1e-3) for token in expected
    )


def test_context_vector_lookups_are_shared_across_tokens():
    rng, lookup_counts = np.random.default_rng(0), []
    counts = rng.poisson(np.linspace(0.05, 1, 150)[:, None], (150, 3000)).astype(
        np.float32
    )
    context_vectors = rng.random((3000, 4), np.float32)
    word_vectors = rng.random((75, 4), np.float32)
    row_ids, context_ids = np.nonzero(counts)
    offsets = np.searchsorted(row_ids, np.arange(151))
    packed_columns = {
        "contexts": pack_arrays(context_ids.astype(np.int32), offsets),
        "counts": pack_arrays(counts[row_ids, context_ids], offsets),
    }
    batch = pa.record_batch(
        {"id": np.arange(150) % 75, "piece": np.zeros(150, np.int64), **packed_columns}
    )

    def compute_tile_sums(tile, vectors):
        lookup_counts.append(len(tile.held))
        return np.column_stack(
            [
                tile.combined(tile.counts),
                tile.totals(tile.counts * tile.products(vectors)),
            ]
        )

    sums = np.zeros((75, 5), np.float32)
    expected_context_sums = (counts[:75] + counts[75:]) @ context_vectors
    shards.CountMatrix(batch, context_vectors, np.asarray).add_to(
        sums, compute_tile_sums, np.arange(75), word_vectors
    )
    assert np.allclose(
        sums,
        np.column_stack(
            [expected_context_sums, np.vecdot(expected_context_sums, word_vectors)]
        ),
    )
    assert sum(lookup_counts) < len(row_ids) / 10


def test_partition_keys_cover_every_partition(spark):
    keys_df = frame(
        spark, [(key,) for key in partition_keys(spark, 24)], "key bigint"
    ).repartition(24, "key")
    assert_rows(
        keys_df.select(spark_partition_id()),
        [(partition_id,) for partition_id in range(24)],
    )


def test_weighting_is_equivalent_to_duplicating_texts(spark, corpus_words):
    text_counts = Counter(text for _, text, _ in themed_articles())
    texts_df = frame(spark, list(text_counts.items()), "text string, copies bigint")
    actual = collect_vectors(learn_word_vectors(texts_df, weight="copies").table)
    expected = collect_vectors(corpus_words.table)
    assert actual.keys() == expected.keys()
    assert all(
        np.allclose(actual[token], expected[token], atol=1e-3) for token in expected
    )


def test_training_is_numerically_stable_with_large_weights(corpus):
    vectors = collect_vectors(
        learn_word_vectors(
            corpus.withColumn("edges", lit(10**11)), weight="edges"
        ).table
    )
    assert all(np.isfinite(vector).all() for vector in vectors.values())
    assert (
        cosine_similarity(vectors["m1"], vectors["music"])
        > 0.9
        > 0.5
        > cosine_similarity(vectors["m1"], vectors["science"])
    )


def test_training_handles_texts_without_cooccurrences(spark):
    word_vectors = learn_word_vectors(
        frame(spark, [("one",), ("",), ("\t",)], "text string")
    )
    assert {
        token: vector.any()
        for token, vector in collect_vectors(word_vectors.table).items()
    } == {"one": True, "": True}


@pytest.mark.parametrize(
    "broadcast_bytes",
    [0, 8_000, 10**8],
    ids=["all joined", "some joined", "all broadcast"],
)
def test_text_vector_is_mean_of_all_token_vectors(
    spark, salted, corpus_words, broadcast_bytes
):
    texts = [(text,) for _, text, _ in themed_articles()] + [
        ("unseen",),
        ("unseen art unseen",),
    ]
    vectors = collect_vectors(corpus_words.table)
    means_df = TokenVectors(corpus_words.table, 100, broadcast_bytes).with_mean(
        frame(spark, texts, "text string")
    )
    assert_rows(
        means_df,
        [
            (text, mean_vector(text, vectors).tolist(), len(split_tokens(text)))
            for (text,) in texts
        ],
    )


def test_only_texts_with_a_rare_token_are_joined(spark, monkeypatch):
    summed_rows = []

    def spy_sum_vectors(df, *args):
        summed_rows.extend(as_rows(df.select("vector")))
        return reduction.sum_vectors(df, *args)

    monkeypatch.setattr(token_vectors, "sum_vectors", spy_sum_vectors)
    vectors_df = frame(
        spark, [("a", 100, [1.0]), ("seldom", 1, [0.25])], token_vectors.VECTORS_SCHEMA
    )
    expected = [
        ("a", [1.0]),
        ("a a", [2.0]),
        ("a seldom", [1.25]),
        ("a seldom", [1.25]),
        ("a new", [1.0]),
        (None, [0.0]),
    ]
    texts_df = frame(spark, [(text,) for text, _ in expected], "text string")
    assert_rows(
        TokenVectors(vectors_df, 1, broadcast_bytes=8).with_sum(texts_df), expected
    )
    assert len(summed_rows) == 1


def long_tailed_vocabulary(spark, tail_size: int, occurrences: int):
    """Build one-hot vectors for w0 to w19, plus ``tail_size`` words that occur once and cycle through the same axes."""
    return spark.range(20 + tail_size).selectExpr(
        "concat('w', id) AS token",
        f"if(id < 20, {occurrences}L, 1L) AS occurrences",
        "transform(sequence(0, 19), axis -> float(axis = id % 20)) AS vector",
    )


@pytest.mark.parametrize("tail, occurrences", [(110_000, 10**6), (330_000, 2**62)])
def test_topic_assignment_uses_long_tail_vectors_without_collecting_them(
    spark, monkeypatch, tail, occurrences
):
    vectors_df = long_tailed_vocabulary(spark, tail, occurrences)
    to_arrow = type(vectors_df).toArrow
    collected_tables = []

    def spy_to_arrow(df):
        collected_tables.append(to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(vectors_df), "toArrow", spy_to_arrow)
    model = TopicModel(TokenVectors(vectors_df, 20), [f"w{axis}" for axis in range(20)])
    expected = [
        ("w3", "w3"),
        ("w3 w107 w100007", "w7"),
        ("w9 w25", "w5"),
        ("w9 w25", "w5"),
        ("x", "w0"),
        (None, "w0"),
    ]
    assert_rows(
        model.assign(frame(spark, [(text,) for text, _ in expected], "text string")),
        expected,
    )
    assert [
        len(table) for table in collected_tables if "vector" in table.column_names
    ] == [20]


@pytest.mark.parametrize(
    "tail, occurrences",
    [(1000, 10**6), (110_000, 1000)],
    ids=["small", "much of the text"],
)
def test_small_or_frequently_used_tail_is_broadcast(spark, tail, occurrences):
    word_vectors = TokenVectors(long_tailed_vocabulary(spark, tail, occurrences), 20)
    assert "Join" not in get_physical_plan(
        word_vectors.with_sum(frame(spark, [("w3 w107",)], "text string"))
    )


def test_revision_stream_scoring_uses_long_tail_vectors(spark, tmp_path):
    vectors_path = f"{tmp_path}/words"
    source_path = f"{tmp_path}/edits"
    schema = schemas.TABLE_SCHEMAS["article_revisions"]
    long_tailed_vocabulary(spark, 110_000, 10**6).write.parquet(vectors_path)
    frame(
        spark,
        [revision(1, "7", 3, "w3"), revision(2, "8", 3, "w3 w107 w100007")],
        schema,
    ).write.parquet(source_path)
    job = RevisionTopics(
        spark, f"{tmp_path}/output", vectors_path, [f"w{axis}" for axis in range(20)]
    )
    job.start(read_parquet_stream(spark, source_path, schema)).awaitTermination()
    assert_rows(job.result(), [(1, "7", "w3"), (2, "8", "w7")])


def test_phrase_vector_is_mean_of_word_vectors(corpus_words):
    phrases = ["Art MUSIC", "art unseen", "unseen", " "]
    vectors = collect_vectors(corpus_words.table)
    assert np.allclose(
        corpus_words.of_words(phrases),
        [mean_vector(phrase, vectors) for phrase in phrases],
    )


@pytest.mark.parametrize(
    "settings", [{"dimensions": 0}, {"tolerance": 0}, {"window": 0}]
)
def test_config_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        SkipGramConfig(**settings)


def test_partial_counts_are_shuffled_as_binary(spark, monkeypatch):
    shuffled_dtypes = []

    def spy_combine_partials(partials_df, *args):
        shuffled_dtypes.extend(dtype for _, dtype in partials_df.dtypes)
        return reduction.combine_partials(partials_df, *args)

    monkeypatch.setattr(cooccurrence, "combine_partials", spy_combine_partials)
    texts_df = frame(
        spark, [("A b", 3), ("\t", 1), (None, 1)], "text string, weight bigint"
    )
    counts_df = context_counts(
        texts_df, 1, spark.sparkContext.broadcast(pa.array(["a", "b"]))
    )
    assert_rows(counts_df, [(0, 0, [0, 1], [0.0, 3.0]), (1, 0, [0], [3.0])])
    assert set(shuffled_dtypes) == {"binary"}


def test_tokens_are_counted_without_explode(spark, in_small_pieces):
    texts = [("a  B\ta ", 2), ("ΟΔΟΣ\nb", 2**60 + 1), ("", 5), (" \r", 7), (None, 9)]
    counts_df = cooccurrence.token_counts(
        frame(spark, texts, "text string, weight bigint")
    )
    assert_rows(
        counts_df,
        [("a", 4, 2), ("b", 2**60 + 3, 2), ("οδος", 2**60 + 1, 1), ("", 7, 2)],
    )
    assert "Generate" not in get_physical_plan(counts_df)


def test_texts_with_the_same_rare_tokens_share_one_sum(spark, monkeypatch):
    input_row_counts = []

    def spy_sum_vectors(df, *args):
        input_row_counts.append(df.count())
        return reduction.sum_vectors(df, *args)

    monkeypatch.setattr(token_vectors, "sum_vectors", spy_sum_vectors)
    vectors_df = frame(
        spark, [("a", 100, [1.0]), ("seldom", 1, [0.25])], token_vectors.VECTORS_SCHEMA
    )
    expected = [("a " * count + "seldom", [count + 0.25]) for count in range(4)]
    texts_df = frame(spark, [(text,) for text, _ in expected], "text string")
    assert_rows(
        TokenVectors(vectors_df, 1, broadcast_bytes=8).with_sum(texts_df), expected
    )
    assert input_row_counts == [1]


@pytest.mark.parametrize(
    "broadcast_bytes", [8, 100], ids=["some joined", "all broadcast"]
)
def test_with_mean_counts_and_sums_tokens_in_one_pass(spark, broadcast_bytes):
    vectors_df = frame(
        spark, [("a", 100, [1.0]), ("seldom", 1, [0.5])], token_vectors.VECTORS_SCHEMA
    )
    expected = [
        ("a  seldom ", [0.5], 3),
        ("", [0.0], 1),
        ("\t", [0.0], 0),
        (None, [0.0], None),
    ]
    texts_df = frame(spark, [(text,) for text, *_ in expected], "text string")
    means_df = TokenVectors(vectors_df, 1, broadcast_bytes).with_mean(texts_df)
    assert "split(" not in get_physical_plan(means_df)
    assert_rows(means_df, expected)
