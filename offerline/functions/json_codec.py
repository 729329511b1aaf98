"""JSON encoding and decoding of deal messages.

Decoding follows the topic's message format: the UTF-8 value must be one JSON
object; field names are case-sensitive; ``price`` must be a JSON number;
the other seven fields are text (a JSON number becomes its text); unknown
fields are ignored and absent ones are NULL.  Spark's ``from_json`` in
PERMISSIVE mode does exactly this and keeps a partial result when only the
price has the wrong type, which the corrupt-record column exposes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from offerline.schemas import DEAL_MESSAGE, MESSAGE_FIELDS

CORRUPT = "_corrupt_record"
_DECODE_SCHEMA = StructType(DEAL_MESSAGE.fields + [StructField(CORRUPT, StringType())])
# Forms that Spark's parser accepts by default although they are not JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DECODE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, **STRICT}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_text(value) -> Column:
    """A binary message value as text, invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def decode_message(text) -> Column:
    """Parse message text with the fixed eight-field schema (plus corrupt)."""
    return F.from_json(_col(text), _DECODE_SCHEMA, _DECODE_OPTIONS)


def is_json_object(text) -> Column:
    """True when the text is one well-formed JSON object and nothing else."""
    strict = F.try_parse_json(_col(text)).isNotNull()
    return strict & F.json_object_keys(_col(text)).isNotNull() & is_one_value(text)


def is_one_value(text) -> Column:
    """True when the text is exactly one JSON value: the parser itself stops after the first."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), _col(text), F.lit("]"))) == 1, F.lit(False))


def encode_message(*cols) -> Column:
    """Serialise columns as one JSON object, writing nulls as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def message_struct(timestamp_col="original_timestamp") -> list[Column]:
    """The eight message fields from deal-table columns, in topic order."""
    out = []
    for name in MESSAGE_FIELDS:
        src = timestamp_col if name == "timestamp" else name
        out.append(F.col(src).alias(name))
    return out
