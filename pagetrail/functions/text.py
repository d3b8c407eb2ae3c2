"""Word splitting and tokenization."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    regexp_like,
    replace,
    rtrim,
    sha2,
    size,
    split,
    unhex,
    when,
)

# ASCII whitespace other than the space: tab, line feed, vertical tab, form feed and carriage return.
_OTHER_WHITESPACE = "\t\n\x0b\f\r"


def words(text: Column | str) -> Column:
    """Split text on each space, preserving case, punctuation and empty words."""
    return split(text, " ")


def tokenize(text: str) -> Column:
    """Tokenize text for model training, matching the output of Spark ML's ``Tokenizer``.

    Text is lowercased and split on each ASCII whitespace character. Empty tokens are kept unless trailing.
    An empty string yields one empty token; a whitespace-only string yields none.
    """
    return when(_is_only_whitespace(text), array()).otherwise(
        split(_normalize_whitespace(_to_lowercase(text)), " ")
    )


def to_token_line(text: str) -> Column:
    """Lowercase text for :func:`split_token_lines`. A string transfers to a Python worker much faster than an array."""
    return _to_lowercase(text)


def split_token_lines(lines: pa.Array) -> pa.Array:
    """Split :func:`to_token_line` output within a task, matching :func:`tokenize`. Lines without tokens become null."""
    normalized = pc.ascii_rtrim(lines.cast(pa.string()), " " + _OTHER_WHITESPACE)
    for separator in _OTHER_WHITESPACE:
        normalized = pc.replace_substring(normalized, separator, " ")
    is_only_whitespace = pc.and_(pc.equal(normalized, ""), pc.not_equal(lines, ""))
    return pc.split_pattern(pc.if_else(is_only_whitespace, None, normalized), " ")


def token_count(text: str) -> Column:
    """Count the tokens that :func:`tokenize` would produce."""
    return (
        when(_is_only_whitespace(text), 0)
        .otherwise(size(split(_normalize_whitespace(col(text)), " ")))
        .cast("bigint")
    )


def is_blank(line: Column | str) -> Column:
    """Check whether a raw line is empty or contains only spaces and tabs."""
    return regexp_like(line, lit(r"\A[ \t]*+\z"))


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, for use as a grouping or join key without shuffling the full text."""
    return unhex(sha2(text, 256))


def _is_only_whitespace(text: str) -> Column:
    return (col(text) < "!") & col(text).rlike(r"\A\s++\z")


def _to_lowercase(text: str) -> Column:
    # Use the root collation so lowercasing does not depend on the executor locale.
    return expr(f"lower({text} COLLATE UNICODE) COLLATE UTF8_BINARY")


def _normalize_whitespace(text: Column) -> Column:
    # Splitting on a single literal character avoids a regex, which outweighs the cost of these replacements.
    for separator in _OTHER_WHITESPACE:
        text = replace(text, lit(separator), lit(" "))
    return rtrim(text)
