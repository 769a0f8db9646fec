"""Reading JSON transaction payloads.

A payload is a JSON object ``{"user": text, "balance": amount, "time": text}``;
field order does not matter and extra fields are ignored.  The payload is
parsed once into a VARIANT, which keeps JSON types apart (number, text,
boolean, null, absent), so the amount and time rules below are exact:

* ``balance`` is an amount to add: a JSON number as is, text holding a decimal
  number its value, ``true`` 1.0, anything else (null, other text, false,
  objects) 0.0.
* ``time`` must be text ``yyyy-MM-dd HH:mm:ss.SSS`` (three fraction digits,
  hour 00-23, minute and second 00-59, month 01-12, day 01-31, year from
  0001).  A day past the month's end moves to the month's last day, as a
  lenient local date-time parser does.  Anything else makes the record bad.

Bad records carry a reason, checked in this order: ``not_json`` (not a JSON
object), ``missing_field`` (no ``balance`` or no ``time``), ``bad_time``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_JSON = "not_json"
MISSING_FIELD = "missing_field"
BAD_TIME = "bad_time"

# Local date-time text the producer writes: yyyy-MM-dd HH:mm:ss.SSS (year 0001-9999).
TIME_PATTERN = (r"^(?!0000)[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) "
                r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}\z")

# Session setting under which an object may repeat a field, and the last value counts.
LAST_FIELD_WINS = ("spark.sql.variant.allowDuplicateKeys", "true")

# Text that counts as an amount; a cast would also take "NaN", "Infinity" and "12d".
AMOUNT_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# The fold's seed time: an account's time is never before this.
SEED_TIME = "2020-12-01 00:00:00"


def seed_time() -> Column:
    return F.lit(SEED_TIME).cast("timestamp_ntz")


def parse_payload(df: DataFrame, payload: str = "payload", out: str = "_v") -> DataFrame:
    """Add the payload text parsed into a VARIANT; null when it is not valid JSON.

    The JSON parser stops at the end of the first value.  The payload is
    therefore parsed as the first element of an array, before a hash of it: the
    hash is only found there if the payload is one whole value.
    """
    text, mark = F.col(payload), F.xxhash64(payload)
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.try_variant_get("_array", "$[1]", "bigint") == mark
    return df.withColumn("_array", array).withColumn(
        out, F.when(whole, F.try_variant_get("_array", "$[0]", "variant"))).drop("_array")


def _get(v: Column, path: str, typ: str | None = None) -> Column:
    if typ is None:
        return F.try_variant_get(v, path, "variant")
    return F.try_variant_get(v, path, typ)


def local_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss.SSS`` to TIMESTAMP_NTZ, clamping the day.

    Null when the text does not match the pattern.
    """
    first = F.concat(F.substring(text, 1, 8), F.lit("01"))
    last_day = F.concat(F.last_day(first.try_cast("date")).cast("string"), F.substring(text, 11, 13))
    # Only a day past the month's end fails the first cast.
    ts = F.coalesce(text.try_cast("timestamp_ntz"), last_day.try_cast("timestamp_ntz"))
    return F.when(text.rlike(TIME_PATTERN), ts)


def payload_fields(v: Column) -> dict[str, Column]:
    """Typed fields and bad-record reason from a parsed payload variant ``v``.

    Returns columns ``reason`` (null when good), ``amount``, ``time`` and
    ``holder`` (the ``user`` field when it is JSON text).
    """
    has_balance = _get(v, "$.balance").isNotNull()
    has_time = _get(v, "$.time").isNotNull()
    time = local_time(_get(v, "$.time", "string"))
    # Good records are told first, as they are the most; only an object has fields.
    reason = (F.when(has_balance & time.isNotNull(), F.lit(None).cast("string"))
               .when(has_balance & has_time, F.lit(BAD_TIME))
               .when(F.schema_of_variant(v).startswith("OBJECT"), F.lit(MISSING_FIELD))
               .otherwise(F.lit(NOT_JSON)))
    user = _get(v, "$.user")
    holder = F.when(F.schema_of_variant(user) == "STRING", F.try_variant_get(user, "$", "string"))
    balance = _get(v, "$.balance", "string")
    number = (F.schema_of_variant(_get(v, "$.balance")) != "STRING") | balance.rlike(AMOUNT_PATTERN)
    amount = F.coalesce(F.when(number, _get(v, "$.balance", "double")), F.lit(0.0))
    return {"reason": reason, "amount": amount, "time": time, "holder": holder}
