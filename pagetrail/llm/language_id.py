"""Language identification with a string kernel.

The kernel of two texts is the number of distinct character n-grams they share, for all lengths up to a maximum,
normalised so that a text's kernel with itself is 1. One-vs-rest ridge regression is fitted in the span of a few
landmark texts (the Nystroem method), which keeps the model size independent of the corpus size.
"""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    greatest,
    length,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from pagetrail.llm.arrays import (
    GOLDEN,
    HashIndex,
    segment_ids,
    release_memory,
    mix64,
    slice_texts_by_bytes,
)
from pagetrail.llm.sharing import broadcast_with_code
from pagetrail.operators.layout import repartition_small_input
from pagetrail.operators.ranking import top_k
from pagetrail.sources.scratch import ScratchTable

UNDETERMINED = "und"
# A presence matrix has one row per text and one column per n-gram in the batch, so limit both dimensions.
_BATCH_BYTES = 2**18
_ROW_BYTES = 2**11
_SPACE = ord(" ")


@dataclass(frozen=True)
class KernelSettings:
    """Hyperparameters for the string kernel model.

    ``sample_size`` caps the number of distinct labelled training texts. Both the sample and the landmarks are
    split evenly across languages.
    """

    longest_gram: int = 4
    sample_size: int = 8000
    landmarks: int = 512
    ridge: float = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` has one row per landmark n-gram and one column per language. It is the product of the landmark
    presence matrix and the regression coefficients, so a single multiplication by a batch's presence matrix gives
    the weighted sums of its kernel values over all landmarks.
    """

    languages: tuple[str, ...]
    longest_gram: int
    grams: HashIndex
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``lang_pred`` and ``score``, that language's share of the positive regression outputs."""
        outputs = np.zeros((len(texts), len(self.languages) + 1))
        for row_slice, presence, ngrams in _iter_ngram_presence_batches(
            texts, self.longest_gram
        ):
            columns, vocab_indices = self.grams.matches(ngrams)
            outputs[row_slice, :-1] = presence[:, columns] @ self.weights[vocab_indices]
            outputs[row_slice, -1] = np.where(presence.any(axis=1), -np.inf, np.inf)
        positive_outputs = outputs[:, :-1].clip(min=0)
        scores = positive_outputs.max(axis=1, initial=0) / positive_outputs.sum(
            axis=1
        ).clip(min=1e-12)
        labels = pa.array([*self.languages, UNDETERMINED]).take(outputs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores.round(4))], ["lang_pred", "score"]
        )

    def as_function(self, spark: SparkSession) -> Callable[[Column | str], Column]:
        """Broadcast the model and return a UDF that applies :meth:`predict` to a text column."""
        broadcast_model = broadcast_with_code(spark, self)

        @arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            predictions = broadcast_model.value.predict(texts)
            release_memory()
            return predictions

        return predict_language


def fit_language_model(
    labelled_df: DataFrame, settings: KernelSettings = KernelSettings()
) -> LanguageModel:
    """Fit a model on the full ``text`` and ``lang`` of a bounded sample of rows, selected by text hash.

    Rows with a null language or no letters are ignored, and duplicate rows count once. If no usable rows remain,
    the model has no languages and predicts ``und`` for every text.
    """
    sample = _sample_training_texts(labelled_df, settings)
    longest = settings.longest_gram
    if not sample.count:
        return LanguageModel(
            (), longest, HashIndex(np.zeros(0, np.uint64)), np.zeros((0, 0), np.float32)
        )
    train_df = sample.rows.repartition(
        labelled_df.sparkSession.sparkContext.defaultParallelism
    )
    landmarks = _Landmarks.of(train_df.filter("is_landmark"), longest)
    broadcast_landmarks = broadcast_with_code(labelled_df.sparkSession, landmarks)

    @arrow_udf("array<float>")
    def compute_kernels(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(broadcast_landmarks.value.kernels(texts, longest)),
            pa.list_(pa.float32()),
        )

    train_table = train_df.select(
        "lang", "place", "is_landmark", compute_kernels("text").alias("kernels")
    ).toArrow()
    broadcast_landmarks.destroy()
    train_table = train_table.sort_by([("lang", "ascending"), ("place", "ascending")])
    kernels = (
        pc.list_flatten(train_table["kernels"])
        .to_numpy()
        .reshape(len(train_table), -1)
        .astype(np.float64)
    )
    labels = train_table["lang"].combine_chunks().dictionary_encode()
    targets = np.eye(len(labels.dictionary))[labels.indices.to_numpy()]
    # Add a small diagonal term, since landmarks with identical n-grams would otherwise make the system singular.
    penalty = kernels[train_table["is_landmark"].to_numpy()] + 1e-4 * np.eye(
        kernels.shape[1]
    )
    coefficients = np.linalg.solve(
        kernels.T @ kernels + settings.ridge * penalty, kernels.T @ targets
    )
    return LanguageModel(
        tuple(labels.dictionary.to_pylist()),
        longest,
        landmarks.grams,
        landmarks.times(coefficients),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row, predicted from its full ``text``.

    Null texts and texts without letters get ``und`` with score 0. Ties go to the first language in code point order.
    Predictions depend only on the text. Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    texts_df = repartition_small_input(docs.select("doc_id", "text"))
    predict_udf = model.as_function(docs.sparkSession)
    return texts_df.select("doc_id", predict_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Return the rows, unchanged, whose ``text`` contains a letter and has a language score of at least ``min_score``.

    A model with no languages cannot score texts, so in that case every text containing a letter is kept.
    """
    with_letters = docs.filter(_has_letter(col("text")))
    if not model.languages:
        return with_letters
    return repartition_small_input(with_letters).filter(
        model.as_function(docs.sparkSession)("text")["score"] >= min_score
    )


@dataclass(frozen=True)
class _Landmarks:
    """A bit-packed presence matrix (n-grams by landmarks), with the L2 normalisation factor of each landmark."""

    grams: HashIndex
    bits: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, landmarks_df: DataFrame, longest: int) -> "_Landmarks":
        @arrow_udf("array<bigint>")
        def extract_ngrams(texts: pa.Array) -> pa.Array:
            batches = _iter_ngram_presence_batches(texts, longest)
            ngram_sets = [
                ngrams[row > 0].view(np.int64)
                for _, presence, ngrams in batches
                for row in presence
            ]
            return pa.array(ngram_sets, pa.list_(pa.int64()))

        ngram_table = landmarks_df.select(
            "lang", "place", extract_ngrams("text").alias("grams")
        ).toArrow()
        ngram_sets = ngram_table.sort_by(
            [("lang", "ascending"), ("place", "ascending")]
        )["grams"]
        sizes = pc.list_value_length(ngram_sets).to_numpy()
        ngrams, ngram_ids = np.unique(
            pc.list_flatten(ngram_sets).to_numpy().view(np.uint64), return_inverse=True
        )
        bits = np.zeros((len(ngrams), (len(ngram_sets) + 7) // 8), np.uint8)
        landmark_ids = segment_ids(sizes)
        np.bitwise_or.at(
            bits,
            (ngram_ids, landmark_ids // 8),
            (128 >> landmark_ids % 8).astype(np.uint8),
        )
        return cls(HashIndex(ngrams), bits, sizes.clip(min=1) ** -0.5)

    def kernels(self, texts: pa.Array, longest: int) -> Iterator[np.ndarray]:
        """Yield each text's kernel values against all landmarks."""
        for _, presence, ngrams in _iter_ngram_presence_batches(texts, longest):
            columns, vocab_indices = self.grams.matches(ngrams)
            yield from (
                (presence[:, columns] @ self._presence(self.bits[vocab_indices]))
                * self.scales
            ).astype(np.float32)

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to n-gram weights."""
        scaled = (coefficients * self.scales[:, None]).astype(np.float32)
        blocks = np.array_split(self.bits, 1 + len(self.bits) // 2**14)
        return np.vstack([self._presence(block) @ scaled for block in blocks])

    def _presence(self, bits: np.ndarray) -> np.ndarray:
        return np.unpackbits(bits, axis=1, count=len(self.scales)).astype(np.float32)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_training_texts(
    labelled_df: DataFrame, settings: KernelSettings
) -> ScratchTable:
    """Sample the texts with the lowest hashes in each language, with their rank in ``place``.

    A pre-filter limits the shuffle to about twice the sample size.
    """
    valid_df = labelled_df.filter(col("lang").isNotNull() & _has_letter(col("text")))
    hashed_df = valid_df.select(
        "lang", "text", (shiftrightunsigned(xxhash64("text"), 11) / 2**53).alias("draw")
    )
    languages = ScratchTable(
        hashed_df.groupBy("lang").agg(approx_count_distinct("draw").alias("texts"))
    )
    if languages.count > min(settings.landmarks, settings.sample_size):
        raise ValueError(
            f"{languages.count} languages need at least as many landmarks and sampled texts"
        )
    max_texts, max_landmarks = (
        total // max(languages.count, 1)
        for total in (settings.sample_size, settings.landmarks)
    )
    candidates = hashed_df.join(broadcast(languages.rows), "lang").filter(
        col("draw") * col("texts") < 2 * max_texts + 16
    )
    sample = top_k(
        candidates.drop("texts").distinct(), ["lang"], ["draw", "text"], max_texts
    )
    # Avoid very long texts as landmarks: texts of typical length work better and keep the model small.
    landmark_window = Window.partitionBy("lang").orderBy(
        greatest(length("text"), lit(10_000)), "place"
    )
    return ScratchTable(
        sample.withColumn(
            "is_landmark", row_number().over(landmark_window) <= max_landmarks
        )
    )


def _iter_ngram_presence_batches(
    texts: pa.Array, longest: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each batch's row slice, its L2-normalised presence matrix and the n-gram hash of each column.

    Case is ignored, and any character other than a letter or combining mark is treated as a space. A text without
    letters gets an all-zero row.
    """
    padding = " " * (longest - 1)
    for row_slice in slice_texts_by_bytes(texts, _BATCH_BYTES, _ROW_BYTES):
        padded = [f"{padding}{text or ''} " for text in texts[row_slice].to_pylist()]
        codes, alphabet = _encode_letters("".join([*padded, padding]))
        text_ids = segment_ids(np.array([len(text) for text in padded]))
        ngram_ids = codes[: len(text_ids)]
        ngrams = mix64(alphabet)
        blocks = []
        block_ngrams = []
        for shift in range(longest):
            if shift:
                pairs = pa.array(
                    ngram_ids * len(alphabet) + codes[shift : shift + len(text_ids)]
                ).dictionary_encode()
                prefix_ids, last_codes = np.divmod(
                    pairs.dictionary.to_numpy(), len(alphabet)
                )
                ngram_ids = pairs.indices.to_numpy().astype(np.int64)
                ngrams = mix64(ngrams[prefix_ids] * GOLDEN + alphabet[last_codes])
            block = np.zeros(len(padded) * len(ngrams), bool)
            block[text_ids * len(ngrams) + ngram_ids] = True
            blocks.append(block.reshape(len(padded), -1))
            block_ngrams.append(ngrams)
        presence = np.hstack(blocks)
        has_letter = blocks[0][
            :, [chr(code_point).isalpha() for code_point in alphabet]
        ].any(axis=1)
        scales = (has_letter / np.sqrt(np.count_nonzero(presence, axis=1))).astype(
            np.float32
        )
        yield row_slice, presence * scales[:, None], np.concatenate(block_ngrams)


def _encode_letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode a text, returning the codes and their alphabet of lowercase letters, marks and the space."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lookup = np.bincount(code_points)
    used = np.flatnonzero(lookup)
    normalised = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
        for char in map(chr, used)
    ]
    alphabet, lookup[used] = np.unique(
        np.array(normalised, np.uint64), return_inverse=True
    )
    return lookup.take(code_points), alphabet
