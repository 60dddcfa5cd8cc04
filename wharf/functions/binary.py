"""Binary columns: recognising them by declared type and storing them as text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Base type names (information_schema.columns.data_type) of MySQL binary columns.
BLOB_TYPES = ("tinyblob", "blob", "mediumblob", "longblob")
VARBINARY_TYPES = ("varbinary",)
FIXED_BINARY_TYPES = ("binary",)
BINARY_TYPES = FIXED_BINARY_TYPES + VARBINARY_TYPES + BLOB_TYPES


def base_type(data_type: Column | str) -> Column:
    """Lower-cased, trimmed base type name of a catalog ``data_type`` column."""
    col = F.col(data_type) if isinstance(data_type, str) else data_type
    return F.lower(F.trim(col))


def is_binary_type(data_type: Column | str) -> Column:
    """True for binary, varbinary and the blob family; judged on the base type
    name only, so an enum whose values mention such a word does not count."""
    return base_type(data_type).isin(*BINARY_TYPES)


def is_blob_type(data_type: Column | str) -> Column:
    return base_type(data_type).isin(*BLOB_TYPES)


def is_varbinary_type(data_type: Column | str) -> Column:
    return base_type(data_type).isin(*VARBINARY_TYPES)


def binary_as_hex(col: Column | str) -> Column:
    """Uppercase hexadecimal text, two digits per byte, no separators.

    NULL stays NULL and empty bytes give ''. Unlike base64 it never inserts
    line breaks, and ``unhex`` restores the exact bytes.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.hex(c)


def content_key(col: Column | str) -> Column:
    """A compact grouping key for byte strings of any length.

    Every value is replaced by its SHA-256 digest, so grouping, distinct
    counting and joins shuffle 32 bytes per value instead of whole blobs.
    Equal keys mean equal bytes up to a SHA-256 collision; NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.unhex(F.sha2(c, 256))


def override_types(
    df: DataFrame,
    types: dict[str, str] | None = None,
    binary: str = "hex",
    binary_columns: Iterable[str] | None = None,
) -> DataFrame:
    """Change column types in one projection, keeping column order.

    ``types`` maps column names to Spark SQL types for a plain cast. Columns in
    ``binary_columns`` (default: every ``BinaryType`` column) become hexadecimal
    text when ``binary='hex'`` or are kept as bytes when ``binary='keep'``.
    """
    if binary not in ("hex", "keep"):
        raise ValueError("binary must be 'hex' or 'keep'")
    types = {k.lower(): v for k, v in (types or {}).items()}
    if binary_columns is None:
        to_hex = {f.name.lower() for f in df.schema.fields if isinstance(f.dataType, T.BinaryType)}
    else:
        to_hex = {c.lower() for c in binary_columns}
    if binary == "keep":
        to_hex = set()
    exprs = []
    for f in df.schema.fields:
        name = f.name.lower()
        if name in to_hex:
            exprs.append(binary_as_hex(F.col(f.name)).alias(f.name))
        elif name in types:
            exprs.append(F.col(f.name).cast(types[name]).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)
