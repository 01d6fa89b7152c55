"""Encode and decode record values in the wire format: 4-byte big-endian two's-complement integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    lpad,
    octet_length,
    shiftleft,
    shiftright,
    unhex,
    when,
)

from tickloom.functions.columns import as_column

INT32_BYTES = 4


def wrap_int32(number: Column | str) -> Column:
    """Truncate a 64-bit integer to a signed 32-bit integer, wrapping on overflow."""
    return shiftright(shiftleft(number, 32), 32).cast("int")


def decode_int32(value: Column | str) -> Column:
    """Decode a wire value to an integer; null unless it is exactly four bytes long."""
    unsigned = conv(F.hex(value), 16, 10).cast("bigint")
    return when(octet_length(value) == INT32_BYTES, wrap_int32(unsigned))


def encode_int32(number: Column | str) -> Column:
    """Encode an integer as a wire value, wrapping it to 32 bits."""
    low_bits = as_column(number).cast("bigint").bitwiseAND(0xFFFFFFFF)
    return unhex(lpad(F.hex(low_bits), 2 * INT32_BYTES, "0"))


def value_status(value: Column | str) -> Column:
    """Classify a wire value as ``ok`` if decodable, ``absent`` if null, or ``malformed`` otherwise."""
    num_bytes = octet_length(value)
    return (
        when(num_bytes == INT32_BYTES, "ok")
        .when(num_bytes.isNull(), "absent")
        .otherwise("malformed")
    )
