"""Text helpers: url file names and Python-literal rendering of values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_url_name(c: Column | str) -> Column:
    """Percent-decode text as UTF-8, keeping '+' as '+'; text that does not decode stays."""
    c = _col(c)
    decoded = F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    # Bytes that are no UTF-8 decode to U+FFFD, which counts only where the name encodes it.
    broken = decoded.contains("\ufffd") & ~F.upper(c).contains("%EF%BF%BD") & ~c.contains("\ufffd")
    return F.when(broken, c).otherwise(F.coalesce(decoded, c))


def url_file_name(url: Column | str) -> Column:
    """The url's last path segment, percent-decoded (see :func:`decode_url_name`)."""
    return decode_url_name(F.substring_index(_col(url), "/", -1))


# What Python's repr() escapes besides quotes and backslashes: all but letters, marks, digits,
# punctuation, symbols and the plain space.
_NOT_PRINTABLE = r"[\p{C}\p{Z}&&[^ ]]"


def _escaped_characters(text: Column) -> Column:
    """Each non-printable character of `text` as its Python hexadecimal escape."""

    def escaped(i: Column) -> Column:
        one = F.substring(text, i, F.lit(1))
        code = F.ascii(one)
        return F.when(~one.rlike(_NOT_PRINTABLE), one).otherwise(
            F.when(code < 256, F.format_string("\\x%02x", code))
            .when(code < 65536, F.format_string("\\u%04x", code))
            .otherwise(F.format_string("\\U%08x", code)))

    every = F.transform(F.sequence(F.lit(1), F.length(text)), escaped)
    return F.when(text.rlike(_NOT_PRINTABLE), F.array_join(every, "")).otherwise(text)


def python_str_literal(c: Column | str) -> Column:
    """Render text as Python's repr() of a str does; NULL renders as ''.

    Python quotes with single quotes unless the text holds a single quote and no
    double quote. Backslashes, the chosen quote and non-printable characters are escaped.
    """
    c = F.coalesce(_col(c), F.lit(""))
    esc = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    esc = F.replace(F.replace(F.replace(esc, F.lit("\t"), F.lit("\\t")), F.lit("\n"), F.lit("\\n")),
                    F.lit("\r"), F.lit("\\r"))
    esc = _escaped_characters(esc)
    use_double = c.contains("'") & ~c.contains('"')
    single = F.concat(F.lit("'"), F.replace(esc, F.lit("'"), F.lit("\\'")), F.lit("'"))
    double = F.concat(F.lit('"'), esc, F.lit('"'))
    return F.when(use_double, double).otherwise(single)


def shortest_double_text(c: Column | str) -> Column:
    """A double as text that reads back to the same value; NULL renders as 'nan'.

    Spark's double-to-string cast already gives the shortest decimal that round-trips,
    in Java's notation (for example '1.0E-4'), which Python's literal reader accepts.
    """
    c = _col(c)
    return F.coalesce(c.cast("string"), F.lit("nan"))
