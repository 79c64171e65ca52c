"""Parsing of the loyalty event payload.

The event log stores a Python-style dictionary text such as
``{'offer id': 'ab12'}`` or ``{'amount': 12.5}``.  Turning every single quote
into a double quote makes it JSON.  ``from_json`` runs in FAILFAST mode, so a
payload that is not one JSON object, with nothing after it, fails the job.  A
repeated key keeps its last value.  Amounts are read straight into decimal(38,18), so no digit
passes through a double.

Nearly all payloads hold just an offer id or just an amount, in plain letters and digits.
``plain_offer_id`` and ``plain_amount`` read those with a pattern, at a fraction of
the parser's cost; every other text takes the parser.  How a text begins tells which
pattern can match, so only that one is tried.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.sources.schemas import AMOUNT

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("offer id", T.StringType()),
        T.StructField("offer_id", T.StringType()),
        T.StructField("amount", AMOUNT),
    ]
)
WRAPPER_SCHEMA = T.StructType([T.StructField("payload", PAYLOAD_SCHEMA), T.StructField("end", T.IntegerType())])

# Each matches only texts of which the parser would return the same value.
_PLAIN_OFFER_ID = r"\A\{'offer[ _]id': '([0-9A-Za-z]+)'(?:, 'reward': (?:0|[1-9][0-9]{0,8}))?\}\z"
_PLAIN_AMOUNT = r"\A\{'amount': ((?:0|[1-9][0-9]{0,17})(?:\.[0-9]{1,18})?)\}\z"


def _matched(value: Column, start: str, pattern: str) -> Column:
    """What ``pattern`` finds in a text that begins with ``start``, else null."""
    return F.nullif(F.regexp_extract(F.when(F.startswith(value, F.lit(start)), value), pattern, 1), F.lit(""))


def plain_offer_id(value: Column) -> Column:
    """The offer id of a payload in the plain form, else null."""
    return _matched(value, "{'offer", _PLAIN_OFFER_ID)


def plain_amount(value: Column) -> Column:
    """The amount of a payload in the plain form, else null."""
    return _matched(value, "{'amount", _PLAIN_AMOUNT).cast(AMOUNT)


def wrapped_payload(value: Column) -> Column:
    """The payload parsed inside a small wrapper object.

    ``from_json`` stops reading after the first object of a text.  In the wrapper
    a marker follows the payload, so text after the payload either breaks the
    wrapper or hides the marker, which ``checked_payload`` then notices.  Only text
    that writes the marker itself could pass; it is looked at again there."""
    text = F.concat(F.lit('{"payload": '), F.replace(value, F.lit("'"), F.lit('"')), F.lit(', "end": 1}'))
    return F.from_json(text, WRAPPER_SCHEMA, {"mode": "FAILFAST", "allowNonNumericNumbers": "false"})


def checked_payload(wrapped: Column, value: Column) -> Column:
    """The payload as a struct of its three known keys; fails on bad text.

    ``wrapped`` must be a column of an earlier select: it is named three times
    here, and as an expression it would be parsed as often."""
    payload = wrapped.getField("payload")
    # Text with the marker's name, or an escape that could spell it, has to be one value of an array.
    imitates = F.contains(value, F.lit("end")) | F.contains(value, F.lit("\\"))
    values = F.json_array_length(F.concat(F.lit("["), F.replace(value, F.lit("'"), F.lit('"')), F.lit("]")))
    return F.when(
        payload.isNull() | wrapped.getField("end").isNull() | (imitates & (F.coalesce(values, F.lit(0)) != 1)),
        F.raise_error(F.concat(F.lit("event payload is not a JSON object: "), F.coalesce(value, F.lit("null")))),
    ).otherwise(payload)


def offer_id_of(payload: Column) -> Column:
    """Key ``offer id`` when present and non-null, else key ``offer_id``."""
    return F.coalesce(payload.getField("offer id"), payload.getField("offer_id"))


def amount_of(payload: Column) -> Column:
    return payload.getField("amount")
