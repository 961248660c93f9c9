"""Scalar column expressions: text cleaning, number parsing, ids from links, features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space: spaces, tabs, line breaks and the other Unicode space characters.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ALL_SPACE = r"(?U)^\s*$"
# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def is_blank(c: str | Column) -> Column:
    """True for null, empty or white-space-only text."""
    c = col(c)
    return c.isNull() | c.rlike(_ALL_SPACE)


def fill_blank(c: str | Column, fill: str = "0") -> Column:
    """Null, empty or white-space-only text becomes ``fill``; anything else is kept exactly."""
    c = col(c)
    return F.when(is_blank(c), F.lit(fill)).otherwise(c)


def parse_double(c: str | Column) -> Column:
    """The number a text denotes once trimmed, or null when it is blank or not a plain decimal."""
    t = trim_space(c)
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast("double"))


def parse_int(c: str | Column) -> Column:
    """Like :func:`parse_double` for integer fields; a fractional value is not an integer."""
    d = parse_double(c)
    return F.when(d == F.floor(d), d.try_cast("int"))


def parse_whole(c: str | Column) -> Column:
    """The 32-bit integer a text denotes once trimmed; null for anything else, a decimal point included."""
    t = trim_space(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def is_bad_number(c: str | Column, parsed: Column) -> Column:
    """True when the text is not blank but does not read as a number."""
    return (~is_blank(c)) & parsed.isNull()


def id_from_link(href: str | Column, strip_extension_only: bool = False) -> Column:
    """The last path segment of a link, up to its first dot (the whole segment without one).

    An id that itself contains a dot is cut short by that rule; ``strip_extension_only`` removes
    only the last dot and what follows it instead.
    """
    segment = F.substring_index(col(href), "/", -1)
    if strip_extension_only:
        return F.regexp_replace(segment, r"\.[^.]*$", "")
    return F.substring_index(segment, ".", 1)


def scaled_powers(age: str | Column, degree: int) -> list[Column]:
    """``[x, x^2/10^2, ..., x^d/10^d]``: the first term unscaled, term j divided by 10^j."""
    x = col(age).cast("double")
    terms = [x]
    for j in range(2, degree + 1):
        terms.append(F.pow(x, float(j)) / F.lit(10.0**j))
    return terms


def poly_features(age: str | Column, degree: int) -> Column:
    """The scaled polynomial age features as one ``array<double>``."""
    return F.array(*scaled_powers(age, degree))


def sql_double(v: float | None) -> str:
    """A Spark SQL double literal that reads back as exactly ``v`` (null for ``None``)."""
    if v is None:
        return "CAST(NULL AS DOUBLE)"
    text = repr(float(v))
    if text in ("inf", "-inf", "nan"):
        return f"CAST('{text.replace('inf', 'Infinity').replace('nan', 'NaN')}' AS DOUBLE)"
    return f"{text.upper()}D"


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def nearest_centre_sql(features: Sequence[str], centres: Sequence[tuple[int, Sequence[float]]]) -> str:
    """SQL text of :func:`nearest_centre` (one expression, built without per-literal round trips)."""
    ordered = sorted(centres, key=lambda c: c[0])
    xs = [f"CAST({quote_name(f)} AS DOUBLE)" for f in features]
    dists = []
    for _, centre in ordered:
        terms = [f"({x} - {sql_double(v)}) * ({x} - {sql_double(v)})" for x, v in zip(xs, centre)]
        dists.append(" + ".join(terms))
    arr = "array(" + ", ".join(dists) + ")"
    ids = "array(" + ", ".join(str(int(c[0])) for c in ordered) + ")"
    null_test = " OR ".join(f"{quote_name(f)} IS NULL" for f in features)
    # array_min finds the smallest squared distance; array_position returns its first
    # occurrence, so ties go to the lower id.
    return (f"CASE WHEN {null_test} THEN NULL ELSE "
            f"element_at({ids}, CAST(array_position({arr}, array_min({arr})) AS INT)) END")


def nearest_from_distances_sql(distances: str, centres: Sequence[tuple[int, Sequence[float]]]) -> str:
    """Id of the smallest distance in an array column (first occurrence, so the lower id wins)."""
    ids = "array(" + ", ".join(str(int(c[0])) for c in sorted(centres, key=lambda c: c[0])) + ")"
    return f"element_at({ids}, CAST(array_position({distances}, array_min({distances})) AS INT))"


def nearest_centre(features: Sequence[str], centres: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """Id of the nearest centre (Euclidean); ties go to the lower id.

    The centres are literals inside one expression, so assignment is a projection that runs in
    whole-stage codegen: no join and no shuffle.  A point with a null coordinate gets null.
    """
    return F.expr(nearest_centre_sql(features, centres))
