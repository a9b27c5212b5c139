"""Line parsers for the analytics inputs, as native column expressions.

Click lines, link lines, labelled points and combined-format access logs are all
parsed with ``split`` / ``regexp_extract`` / ``try_cast`` so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.functions.text import WHITESPACE_RUN

WHOLE_NUMBER = "^[+-]?[0-9]+$"

# Apache combined log format: ip, identity, user, [time], "request", status, bytes,
# "referer", "agent", then anything.
COMBINED_LOG_PATTERN = (
    r'^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) '
    r'"([^"]+)" "([^"]+)".*')


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(text: Column, dtype: str = "int") -> Column:
    """``text`` as an integer when it is a whole number, else null."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(dtype))


def page_view_fields(line: Column | str, trim: bool = True) -> dict[str, Column]:
    """The first four tab-separated fields of a click line: url, status, zip, user."""
    parts = F.split(_col(line), "\t")

    def field(i: int) -> Column:
        raw = F.get(parts, i)
        return F.trim(raw) if trim else raw

    def number(i: int, dtype: str) -> Column:
        return whole_number(F.trim(F.get(parts, i)), dtype)

    return {
        "url": F.when(field(0) != "", field(0)) if trim else F.get(parts, 0),
        "status": number(1, "int"),
        "zip": number(2, "int"),
        "user_id": number(3, "bigint"),
        "_fields": F.size(parts),
    }


def parse_page_views(df: DataFrame, line: str = "line", keep: tuple[str, ...] = (),
                     strict: bool = True) -> DataFrame:
    """Click lines to (url, status, zip, user_id).

    ``strict`` drops lines with fewer than four fields or a non-numeric status, zip or
    user, as the click-stream jobs do; otherwise bad fields become null.
    """
    f = page_view_fields(line, trim=not strict)
    out = df.select(*keep, f["url"].alias("url"), f["status"].alias("status"),
                    f["zip"].alias("zip"), f["user_id"].alias("user_id"),
                    f["_fields"].alias("_fields"))
    if strict:
        out = out.filter((F.col("_fields") >= 4) & F.col("status").isNotNull()
                         & F.col("zip").isNotNull() & F.col("user_id").isNotNull())
    return out.drop("_fields")


def parse_edges(df: DataFrame, line: str = "line") -> DataFrame:
    """Link lines to distinct (src, dst) edges; lines with fewer than two names skipped."""
    names = F.filter(F.split(_col(line), WHITESPACE_RUN), lambda t: t != "")
    return (df.select(names.alias("_n"))
            .filter(F.size("_n") >= 2)
            .select(F.col("_n")[0].alias("src"), F.col("_n")[1].alias("dst"))
            .distinct())


def parse_labelled_points(df: DataFrame, line: str = "line", width: int = 10,
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines of a label and ``width`` numbers to (label, features array<double>).

    Lines that are not exactly ``width + 1`` numbers are skipped.
    """
    tokens = F.filter(F.split(_col(line), WHITESPACE_RUN), lambda t: t != "")
    nums = F.transform(tokens, lambda t: t.try_cast("double"))
    return (df.select(*keep, nums.alias("_x"))
            .filter((F.size("_x") == width + 1)
                    & F.forall("_x", lambda v: v.isNotNull() & ~F.isnan(v)))
            .select(*keep, F.col("_x")[0].alias("label"),
                    F.slice("_x", 2, width).alias("features")))


def parse_access_log(df: DataFrame, line: str = "line") -> DataFrame:
    """Combined-format log lines to (ip, user, request, bytes) per line.

    A line that does not match, or whose user is ``"-"`` with its quotes, gets the
    all-null key; a byte count that is not a whole number counts 0, and a
    non-matching line adds 0 bytes.
    """
    l = _col(line)
    matched = l.rlike(COMBINED_LOG_PATTERN)

    def g(i: int) -> Column:
        return F.regexp_extract(l, COMBINED_LOG_PATTERN, i)

    keyed = matched & (g(3) != '"-"')
    size = whole_number(g(7), "bigint")
    return df.select(
        F.when(keyed, g(1)).alias("ip"),
        F.when(keyed, g(3)).alias("user"),
        F.when(keyed, g(5)).alias("request"),
        F.when(matched, F.coalesce(size, F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("bytes"),
    )


def parse_vectors(df: DataFrame, line: str = "line", width: int = 10, labelled: bool = False,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines of ``width`` numbers to ``features`` (array<double>); with ``labelled``,
    a leading label as well (see :func:`parse_labelled_points`)."""
    if labelled:
        return parse_labelled_points(df, line, width, keep)
    tokens = F.filter(F.split(_col(line), WHITESPACE_RUN), lambda t: t != "")
    nums = F.transform(tokens, lambda t: t.try_cast("double"))
    return (df.select(*keep, nums.alias("features"))
            .filter((F.size("features") == width)
                    & F.forall("features", lambda v: v.isNotNull() & ~F.isnan(v))))
