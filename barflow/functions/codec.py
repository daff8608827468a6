"""JSON codec of bar messages.

A message is a topic record whose key is the symbol (UTF-8) and whose value
is a UTF-8 JSON object ``symbol, timestamp, open, high, low, close, volume``
with the time as text carrying its UTC offset. Both directions are column
expressions, so a whole topic log is decoded or encoded in one scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.schemas import MEASURES, PAYLOAD_SCHEMA

# ISO date-time text with optional seconds, fraction and UTC offset.
ISO_TIME = (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
            r"(Z|[+-]\d{2}(:?\d{2})?)?$")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_text(value) -> Column:
    """Message bytes as UTF-8 text, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(_c(value).cast("string"))


def parse_time_text(text) -> Column:
    """UTC instant of ISO date-time text; text without offset is UTC."""
    t = _c(text)
    return F.when(t.rlike(ISO_TIME), t.try_cast("timestamp"))


STRICT = {"allowSingleQuotes": "false"}
_TYPED = ", ".join(f"{name} variant" for name in ["symbol", *MEASURES])


def _only_object(text: Column, element: str) -> Column:
    # A parser stops after the first value. In an array with an end mark behind
    # it, whatever follows the object breaks the array, hides the mark or moves it.
    found = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":true}]')), f"array<{element}>", STRICT)
    return F.when((F.size(found) == 2) & (found[1]["_end"].cast("string") == "true"), found[0])


def _fields(schema: str) -> str:
    return f"struct<{schema}, _end boolean>"


def _is_string(text: Column, field: str) -> Column:
    """Whether the payload's own ``field`` is a JSON string.

    A pattern tells that for a flat object. Text with inner objects may hold
    the name twice, and is parsed again with its types kept.
    """
    typed = F.schema_of_variant(_only_object(text, _fields(_TYPED))[field]) == "STRING"
    return F.when(text.rlike(r"(?s)\{.*[{\[]"), F.coalesce(typed, F.lit(False))).otherwise(
        text.rlike(r'"' + field + r'"\s*:\s*"'))


def parse_payload(text) -> Column:
    """The payload struct parsed from message text (fields not yet checked)."""
    typed = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PAYLOAD_SCHEMA)
    return _only_object(_c(text), _fields(typed))


def with_decoded(df, text_col: str, float32: bool = False, keep=None):
    """``df`` with the seven decoded fields added from its ``text_col``.

    Each record is parsed once. The JSON goes into its own column (Catalyst
    keeps an expensive projection apart), and the typed fields come out of
    a one-row generator over it: a later filter on a decoded field cannot be
    pushed beneath a generator, so it never re-parses the text.
    """
    keep = list(keep if keep is not None else df.columns)
    parsed = df.withColumn("_payload", parse_payload(text_col))
    fields = F.struct(*payload_fields(F.col("_payload"), F.col(text_col), float32))
    return parsed.select(*keep, F.inline(F.array(fields)))


def decode_fields(text, float32: bool = False) -> list[Column]:
    """Seven typed payload fields parsed from message text.

    Parsing is permissive: broken text or a non-object gives all NULLs, and
    a field of the wrong JSON type gives NULL for that field alone. Bare
    ``NaN`` and ``Infinity`` are accepted as numbers, but the same words in
    quotes are strings and so NULL, as is a symbol that is not a string.
    Measures are 64-bit; ``float32`` rounds them through 32-bit floats, as
    consumers that declare single-precision fields store them.
    """
    return payload_fields(parse_payload(text), _c(text), float32)


def payload_fields(d: Column, t: Column, float32: bool = False) -> list[Column]:
    """Typed fields of a parsed payload ``d`` of message text ``t``."""
    symbol = F.when(d["symbol"].isNotNull() & _is_string(t, "symbol"),
                    d["symbol"])
    out = [symbol.alias("symbol"),
           parse_time_text(d["timestamp"]).alias("timestamp")]
    for m in MEASURES:
        x = d[m]
        special = F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
        v = F.when(special & _is_string(t, m), F.lit(None).cast("double")).otherwise(x)
        if float32:
            v = v.cast("float").cast("double")
        out.append(v.alias(m))
    return out


def is_json_object(text) -> Column:
    """True when the text parses as a JSON object (``{}`` included)."""
    return _only_object(_c(text), "map<string,string>").isNotNull()


def _num_text(c: Column) -> Column:
    # Shortest text that reads back as the same double; NaN and infinities
    # as the bare tokens the decoder accepts, NULL as null.
    return (F.when(c.isNull(), F.lit("null"))
            .when(F.isnan(c), F.lit("NaN"))
            .when(c == F.lit(float("inf")), F.lit("Infinity"))
            .when(c == F.lit(float("-inf")), F.lit("-Infinity"))
            .otherwise(c.cast("string")))


def time_text(ts) -> Column:
    """'yyyy-MM-dd HH:mm:ss+00:00', with a fraction only when non-zero."""
    t = _c(ts)
    frac = F.pmod(F.unix_micros(t), F.lit(1_000_000))
    base = F.date_format(t, "yyyy-MM-dd HH:mm:ss")
    body = F.when(frac == 0, base).otherwise(
        F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
    return F.concat(body, F.lit("+00:00"))


def encode_value(symbol, ts, open_, high, low, close, volume) -> Column:
    """UTF-8 JSON bytes of one bar: every field present, NaN bare."""
    sym = F.when(_c(symbol).isNull(), F.lit("null")).otherwise(
        F.to_json(F.array(_c(symbol))).substr(F.lit(2), F.length(
            F.to_json(F.array(_c(symbol)))) - 2))
    tt = F.when(_c(ts).isNull(), F.lit("null")).otherwise(
        F.concat(F.lit('"'), time_text(ts), F.lit('"')))
    parts = [F.lit('{"symbol":'), sym, F.lit(',"timestamp":'), tt]
    for name, c in (("open", open_), ("high", high), ("low", low),
                    ("close", close), ("volume", volume)):
        parts += [F.lit(f',"{name}":'), _num_text(_c(c))]
    parts.append(F.lit("}"))
    return F.encode(F.concat(*parts), "UTF-8")


def encode_key(symbol) -> Column:
    return F.encode(_c(symbol), "UTF-8")
