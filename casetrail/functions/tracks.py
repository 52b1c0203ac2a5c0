"""Parsing of monitor track messages.

A track message is JSON text holding an array of track objects::

    [{"type", "name", "format", "unit", "srate", "data": [{"ts", "val"}, ...]}, ...]

``data[].ts`` is epoch seconds (a JSON number or a numeric string) and
``data[].val`` an array of numbers. The helpers below keep every field that
may vary in shape as text at the first parse, so that one odd packet never
nulls out the other tracks of its message; the packet value is parsed on its
own afterwards.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRACK_MESSAGE_SCHEMA = (
    "array<struct<type:string,name:string,format:string,unit:string,srate:string,"
    "data:array<struct<ts:string,val:string>>>>"
)
"""Schema of a track message at the first parse: attributes and packet fields as text."""

LOOSE_TRACK_SCHEMA = "struct<type:string,name:string,format:string,unit:string,srate:string,data:array<string>>"
PACKET_SCHEMA = "struct<ts:string,val:string>"

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
"""Parser options that keep to standard JSON, as ``try_parse_json`` does."""

SAMPLE_ARRAY_SCHEMA = "array<double>"

TRACK_ATTRIBUTES = ("type", "name", "format", "unit", "srate")
"""The attributes that describe one track; together they form the track key."""


def looks_like_array(text: Column) -> Column:
    """True when ``text`` stands in square brackets, blanks aside: the cheap pre-check of the explode.

    ``from_json`` with an array schema wraps a lone object into a one-element
    array, ignores text after the array and returns NULL for text it cannot
    parse, so this check plus a non-NULL parse keeps the arrays.
    """
    return text.rlike(r"^\s*\[") & F.endswith(F.rtrim(text, F.lit(" \t\r\n")), F.lit("]"))


def is_json(text: Column) -> Column:
    """True when ``text`` is one JSON value of any kind.

    It is parsed as the value of a field, so that text after the value is an
    error. Objects may repeat a field name, as the JSON standard allows.
    """
    field = F.from_json(F.concat(F.lit('{"one JSON value":'), text, F.lit("}")), "map<string,string>", STRICT_JSON)
    return field.isNotNull() & (F.size(field) == 1)


def message_problem(text: Column) -> Column:
    """Why a non-NULL message cannot be exploded: 'malformed', 'not_array' or NULL when fine."""
    return F.when(text.isNull(), F.lit(None).cast("string")) \
        .when(~is_json(text), F.lit("malformed")) \
        .when(~text.rlike(r"^\s*\["), F.lit("not_array"))


NUMBER_LIKE = r"-?\d\.\d+E-?\d+"
"""The parse writes very small and very large JSON numbers like this."""

QUOTED = "\x01"
"""Stands before an attribute that was text in the message and only looks like such a number."""


def _without_text_values(text: Column) -> Column:
    """``text`` with packet values that are strings set to null: the parse could not tell ``"[1]"`` from ``[1]``.

    Three plain searches find the few messages that can hold such a string, so
    the others meet no regular expression.
    """
    may_hold = F.contains(text, F.lit('"[')) | F.contains(text, F.lit('" ')) | F.contains(text, F.lit('"\\'))
    return F.when(may_hold, F.regexp_replace(text, r'"val"\s*:\s*"(?:[^"\\]|\\.)*"', '"val":null')).otherwise(text)


def plain_number(text: Column) -> Column:
    """Number text in plain decimals; text marked as quoted stays as it is, without the mark."""
    plain = text.try_cast("double").try_cast("decimal(38,15)").cast("string")
    is_scientific = text.rlike(f"^{NUMBER_LIKE}$")
    number = F.when(is_scientific, F.coalesce(F.regexp_replace(plain, r"\.?0+$", ""), text)).otherwise(text)
    return F.ltrim(number, F.lit(QUOTED))


def _parse_piecewise(text: Column) -> Column:
    """Tracks of a message, each track and packet parsed on its own, so that an odd one spoils no other."""
    attribute = r'("(?:' + "|".join(TRACK_ATTRIBUTES) + r')"\s*:\s*")(' + NUMBER_LIKE + '")'
    marked = F.regexp_replace(text, attribute, r"$1\\u0001$2")

    def track(piece: Column) -> Column:
        return F.transform(F.array(F.from_json(piece, LOOSE_TRACK_SCHEMA, STRICT_JSON)), lambda t: F.struct(
            *[plain_number(t[a]).alias(a) for a in TRACK_ATTRIBUTES],
            F.transform(t["data"], lambda p: F.from_json(p, PACKET_SCHEMA, STRICT_JSON)).alias("data"),
        ))[0]

    return F.transform(F.from_json(marked, "array<string>", STRICT_JSON), track)


def parse_message(text: Column) -> Column:
    """Parse a message known to be a JSON array into an array of track structs.

    Attributes are text: a JSON number in plain decimals, a string as it stood.
    One parse does for nearly all messages. Where an element is not of the
    expected shape it gives no tracks, or a track without data, and some numbers
    come out with an exponent; only such messages are parsed again, piece by
    piece.
    """
    def is_odd(tracks: Column) -> Column:
        def has_exponent(t: Column) -> Column:
            return F.concat_ws(" ", *[t[a] for a in TRACK_ATTRIBUTES]).rlike(NUMBER_LIKE)

        return tracks.isNull() | F.exists(tracks, lambda t: t.isNull() | t["data"].isNull() | has_exponent(t))

    # One-element arrays bind the text and its first parse, so that neither is worked out twice.
    first = F.transform(F.array(_without_text_values(text)), lambda clean: F.struct(
        clean.alias("text"), F.from_json(clean, TRACK_MESSAGE_SCHEMA, STRICT_JSON).alias("tracks")))
    return F.transform(first, lambda m: F.when(is_odd(m["tracks"]), _parse_piecewise(m["text"])).otherwise(m["tracks"]))[0]


def packet_ts_ms(seconds_text: Column) -> Column:
    """Epoch-seconds text (number or numeric string) to epoch ms, floored; NULL if not a decimal number."""
    is_number = seconds_text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    return F.when(is_number, F.floor(seconds_text.try_cast("double") * F.lit(1000)).try_cast("bigint"))


def parse_samples(val_text: Column) -> Column:
    """Packet value text to ARRAY<DOUBLE>.

    ``[]`` stays empty, a null element stays NULL; a scalar, JSON null, nested
    arrays or an absent value give NULL.
    """
    return F.from_json(val_text, SAMPLE_ARRAY_SCHEMA)
