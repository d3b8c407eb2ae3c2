"""Page id expressions. Ids are stored and compared as strings, so ``007`` and ``7`` are different pages."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, octet_length, regexp_replace, when

# Page key layout, from high to low bits: negated leading-zero count, remaining digits right-padded to ten
# places, and the count of those digits. All-zero ids sort first and are encoded as a base plus their length.
_LENGTH_BITS = 4
_DIGIT_BITS = 38
_ALL_ZEROS_KEY_BASE = -(2**63) + 1


def extract_id_digits(raw_id: str) -> Column:
    """Extract the ASCII digits of a raw id, in order: ``id:51``, ``-51`` and ``5.1`` all become ``51``."""
    id_str = col(raw_id).cast("string")
    # Most ids are already clean, and the check costs half as much as the replacement.
    return when(
        id_str.rlike("[^0-9]"), regexp_replace(id_str, "[^0-9]+", "")
    ).otherwise(id_str)


def is_valid_id(raw_id: str) -> Column:
    """Check that a raw id contains digits and that they form a number no greater than 2147483647."""
    id_str = col(raw_id).cast("string")
    # Fast path: skip the regex for ids that start with a digit and are too short to overflow.
    starts_with_digit = (id_str >= "0") & (id_str < ":")
    return (starts_with_digit & (octet_length(id_str) < 10)) | extract_id_digits(
        raw_id
    ).try_cast("int").isNotNull()


def to_page_key(page_id: str) -> Column:
    """Losslessly encode a cleaned id as a bigint that preserves its lexicographic order.

    Iterative jobs shuffle ids repeatedly. Bigints are smaller, and Spark can compute their minimum with a
    hash aggregate, whereas strings require a sort aggregate.
    """
    digits = f"trim(LEADING '0' FROM {page_id})"
    leading_zeros = f"(length({page_id}) - length({digits}))"
    padded = f"bigint(rpad({digits}, 10, '0'))"
    return expr(f"""
        CASE WHEN {page_id} >= '1' THEN shiftleft(bigint(rpad({page_id}, 10, '0')), {_LENGTH_BITS}) + length({page_id})
        WHEN {digits} = '' THEN {_ALL_ZEROS_KEY_BASE}L + length({page_id})
        ELSE -{leading_zeros} * {2**_DIGIT_BITS}L + shiftleft({padded}, {_LENGTH_BITS}) + length({digits}) END
    """)


def from_page_key(key: str) -> Column:
    """Decode a key produced by :func:`to_page_key` back to the page id."""
    leading_zeros = f"int(-shiftright({key}, {_DIGIT_BITS}))"
    padded = f"string(shiftright({key} & {2**_DIGIT_BITS - 1}L, {_LENGTH_BITS}))"
    length = f"int({key} & {2**_LENGTH_BITS - 1})"
    return expr(f"""
        CASE WHEN {key} < {_ALL_ZEROS_KEY_BASE + 2**31}L THEN repeat('0', int({key} - ({_ALL_ZEROS_KEY_BASE}L)))
        ELSE repeat('0', {leading_zeros}) || left({padded}, {length}) END
    """)
