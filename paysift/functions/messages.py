"""Payment messages: JSON encoding for publishing and decoding for consuming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysift.schemas import MESSAGE

# Message field <- payment column.
MESSAGE_FIELDS = [
    ("tx_id", "transaction_id"),
    ("user_id", "user_id"),
    ("merchant_id", "merchant_id"),
    ("amount", "amount"),
    ("currency", "currency"),
    ("status", "status"),
    ("failure_reason", "reason_code"),
    ("payment_method", "payment_method"),
]

_WHOLE_OBJECT = r"\A\s*\{[\s\S]*\}\s*\z"
_STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def encode_message(prefix: str = "") -> Column:
    """JSON text of the eight message fields of a payment row.

    The amount stays a JSON number with the decimal's value and every NULL
    is written as an explicit null.
    """
    fields = [F.col(prefix + source).alias(target) for target, source in MESSAGE_FIELDS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def decode_message(value: Column | str) -> Column:
    """Struct of the eight message fields from a UTF-8 JSON value.

    Keys match case-sensitively; missing keys and JSON null give NULL; a
    number in a text field gives its text; a non-number amount gives a NULL
    amount only. NULL, empty or anything but one whole JSON object gives a
    struct of eight NULLs.
    """
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    parsed = F.from_json(text, MESSAGE, _STRICT)
    empty = F.from_json(F.lit(None).cast("string"), MESSAGE)
    # The parser stops after the first object. Only a single whole one is both
    # the one element of an array and the value of a key.
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    in_object = F.from_json(F.concat(F.lit('{"m":'), text, F.lit("}")), "m string", _STRICT)
    whole = text.rlike(_WHOLE_OBJECT) & (F.size(in_array) == 1) & in_object["m"].isNotNull()
    return F.when(whole, parsed).otherwise(empty)
