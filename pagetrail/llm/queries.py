"""Predefined queries that run each operator on a full corpus table, with equivalent SQL where possible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from pagetrail.llm.chat import ChatTemplate, build_chat_examples
from pagetrail.llm.decontamination import find_leaks
from pagetrail.llm.html_text import extract_main_text
from pagetrail.llm.jaccard_join import find_near_duplicate_components
from pagetrail.llm.language_id import fit_language_model, identify_languages
from pagetrail.llm.mixing import SourceMix, cyclic_weights
from pagetrail.llm.stages import SOURCE_WEIGHTS, encode_tokens, is_held_out
from pagetrail.llm.substring_dedup import remove_repeated_substrings
from pagetrail.llm.tables import load
from pagetrail.llm.vector_search import quantise, top_inner_products
from pagetrail.llm.warc_reader import read_warc
from pagetrail.llm.warc_writer import PAGE_ID_FIELD, write_warc
from pagetrail.operators.joins import join_lookup
from pagetrail.sources.scratch import materialise, new_scratch_path


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations as examples, then return digests of their parsed turns and the text in their loss spans."""
    examples = build_chat_examples(turns, template, keep_unanswered=True)
    loss_text = template.unescape(substr("text", col("loss_start") + 1, "loss_length"))
    parsed = examples.select(
        "conv_id",
        when(col("is_whole"), template.parse(col("text"))).alias("turns"),
        struct("n_turns", loss_text.alias("text")).alias("trained"),
        length("text").alias("chars"),
    )
    transcript = array_join(
        transform("turns", lambda t: concat(t.role, lit("\n"), t.text, lit("\n"))), ""
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(transcript, 256)).alias("turns_sha256"),
        concat_ws("", sort_array(collect_list("trained"))["text"]).alias("trained"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    loss_exprs = [
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
    ]
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "turns_sha256",
        *loss_exprs,
        "formatted_chars",
        "n_examples",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and benchmark item with the highest containment."""
    return find_leaks(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "coalesce(get(leaks, 0).containment, 0) AS containment",
        "get(leaks, 0).item_id AS item_id",
    )


def _shingles_sql(table: str, key: str, words_expr: str) -> str:
    return f"""
        SELECT DISTINCT {key}, unnest(list_transform(
            range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
        FROM (SELECT {key}, {words_expr} AS words FROM {table}) WHERE len(words) > 0"""


_BARE_WORDS = r"regexp_extract_all(lower(text), '[^\x20\x09-\x0D[:punct:]]+')"
BENCHMARK_LEAKS_SQL = f"""
    WITH held AS ({_shingles_sql("documents", "doc_id", _BARE_WORDS)}),
    items AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS size
        FROM ({_shingles_sql("benchmark", "item_id", _BARE_WORDS)})),
    leaks AS (
        SELECT doc_id, item_id, count(*) / size AS containment FROM held JOIN items USING (shingle)
        GROUP BY doc_id, item_id, size HAVING containment >= 0.75)
    SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
        coalesce(max(containment), 0) AS containment, last(item_id ORDER BY containment, item_id) AS item_id
    FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling through 1, 2, 3 and at most three epochs."""
    return SourceMix(
        load(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    ).report()


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read back each payload's size and digest, resolving revisits to their responses."""
    archive_dir = new_scratch_path(spark, "archives")
    write_warc(load(spark, data_dir, "pages"), archive_dir)
    records = materialise(
        read_warc(spark, archive_dir).selectExpr(
            f"bigint(headers['{PAGE_ID_FIELD.lower()}']) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "payload_digest",
            "record_type",
            "coalesce(headers['warc-refers-to'], record_id) AS response_id",
        )
    )
    responses = records.filter("record_type = 'response'")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = join_lookup(revisits, originals, "response_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th embedding, quantised to steps of 1/256."""
    vectors = load(spark, data_dir, "embeddings").select(
        "vec_id", quantise(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 5"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained on those that are not held out."""
    docs = load(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with five-word shingle Jaccard similarity >= 0.75."""
    return find_near_duplicate_components(load(spark, data_dir, "documents"))


_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS = rf"regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+')"
NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE held AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM ({_shingles_sql("documents", "doc_id", _WORDS)})),
    links AS (
        SELECT a.doc_id AS source, b.doc_id AS target FROM held a JOIN held b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, target FROM reached JOIN links ON other = source)
    SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(other) AS component_id
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM held) USING (doc_id) GROUP BY doc_id"""


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and summarise each document's removed and retained bytes."""
    return remove_repeated_substrings(load(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's location, length and checksum."""
    return encode_tokens(spark, load(spark, data_dir, "documents"), data_dir)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(load(spark, data_dir, "pages"))
