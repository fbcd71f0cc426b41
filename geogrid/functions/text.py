"""Read numbers, points, rectangles and times from raw text, as Spark built-ins.

Unreadable text gives null instead of failing the job, so one bad record never aborts a
scan. The readers are DataFrame steps rather than single column expressions: each gate
("is this a number?") and its cast read a column that an earlier projection materialised,
so the regular expressions run once per value. As one nested expression, Catalyst would
evaluate the shared parts of the gate and the cast separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent. 'NaN', 'Infinity' and hexadecimal forms are not numbers here.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# A fixed-point decimal with at most 10 digits before the point and no exponent: the
# values that fit DECIMAL(24,14).
FIXED_POINT_PATTERN = r"[+-]?(?:[0-9]{1,10}(?:\.[0-9]*)?|\.[0-9]+)"

# 'YYYY-MM-DD hh:mm:ss' on a 24-hour clock, 'T' allowed for the space, optional fraction.
TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?"
)

_INF = float("inf")


def _whole(pattern: str) -> str:
    """The pattern as the whole text, white space allowed around it."""
    return r"^\s*" + pattern + r"\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the text is null, empty or only white space."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^\s*$")


def point_fields(c: Column | str) -> Column:
    """The comma fields of a point text '(lon,lat)' after removing every parenthesis."""
    return F.split(F.translate(_col(c), "()", ""), ",", -1)


def comma_fields(c: Column | str) -> Column:
    """The comma fields of a text such as 'x1,y1,x2,y2', empty fields kept."""
    return F.split(_col(c), ",", -1)


def with_finite_doubles(df: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Add, for each ``out: text column``, the nearest finite double of the text, or null.

    Surrounding white space is ignored (Spark's cast trims it). Text that is not a decimal
    number ('NaN', words, blanks, another separator) and numbers that overflow to an
    infinity give null.
    """
    gated = df.withColumns({
        out: F.when(F.col(src).rlike(_whole(DECIMAL_PATTERN)), F.col(src).try_cast("double"))
        for out, src in texts.items()
    })
    return gated.withColumns({
        out: F.when(F.abs(F.col(out)) < F.lit(_INF), F.col(out)) for out in texts
    })


def with_fixed_point_doubles(df: DataFrame, texts: dict[str, str], scale: int = 14) -> DataFrame:
    """Add, for each ``out: text column``, the text as DECIMAL(24, scale), then as a double.

    The decimal rounds half away from zero to ``scale`` places; at most ``24 - scale``
    digits may precede the point. Other text gives null, numbers with an exponent included.
    """
    return df.withColumns({
        out: F.when(
            F.col(src).rlike(_whole(FIXED_POINT_PATTERN)),
            F.col(src).try_cast(f"decimal(24,{scale})").cast("double"),
        )
        for out, src in texts.items()
    })


def with_point(df: DataFrame, src: str, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add ``lon`` and ``lat`` read from a point text '(lon,lat)' in column ``src``.

    Every '(' and ')' is removed, the rest split on ','; the first two fields must be
    decimal numbers with finite values, later fields are ignored. Either both are set or
    both are null.
    """
    fields = "_point_fields"
    split = df.withColumn(fields, point_fields(src)).withColumns({
        "_lon_text": F.get(F.col(fields), 0), "_lat_text": F.get(F.col(fields), 1),
    })
    parsed = with_finite_doubles(split, {lon: "_lon_text", lat: "_lat_text"})
    both = F.col(lon).isNotNull() & F.col(lat).isNotNull()
    return parsed.withColumns({
        lon: F.when(both, F.col(lon)), lat: F.when(both, F.col(lat)),
    }).drop(fields, "_lon_text", "_lat_text")


def with_timestamp(df: DataFrame, src: str, out: str = "pickup_ts") -> DataFrame:
    """Add ``out``: the text of ``src`` read as a wall-clock timestamp without time zone.

    Accepted: 'YYYY-MM-DD hh:mm:ss', 'T' allowed for the space, an optional fraction kept
    to the microsecond, white space around ignored. Other layouts, impossible dates such
    as 30 February and hours beyond 23 give null.
    """
    c = F.col(src)
    return df.withColumn(
        out,
        F.when(c.rlike(_whole(TIMESTAMP_PATTERN)),
               F.translate(c, "T", " ").try_cast("timestamp_ntz")),
    )
