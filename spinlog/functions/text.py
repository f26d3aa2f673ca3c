"""Text rendering for playlists and staging, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters XML 1.0 forbids in text: C0 controls except tab, newline and carriage return, lone
# surrogates, and the two non-characters U+FFFE and U+FFFF.
XML_ILLEGAL = "[\\x{0}-\\x{8}\\x{B}\\x{C}\\x{E}-\\x{1F}\\x{D800}-\\x{DFFF}\\x{FFFE}\\x{FFFF}]"

# Location URL prefix removed from playlist paths wherever it occurs.
FILE_SCHEME = "file://"

TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def slug(name: Column) -> Column:
    """Staging column name of a tag: lower-cased, each space replaced by an underscore."""
    return F.replace(F.lower(name), F.lit(" "), F.lit("_"))


def as_int(text: Column) -> Column:
    """Integer value of decimal text, null when it does not parse."""
    return text.try_cast("int")


def as_long(text: Column) -> Column:
    return text.try_cast("long")


def as_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp without zone; null for any other text."""
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def as_boolean(text: Column) -> Column:
    """``true``/``false`` as a boolean; null for anything else."""
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def duration_seconds(ms_text: Column) -> Column:
    """Milliseconds text to whole seconds, rounding halves to even (2500 → 2, 3500 → 4)."""
    exact = ms_text.try_cast("long").cast("decimal(20,0)") / F.lit(1000)
    return F.bround(exact, 0).cast("long")


def location_to_path(location: Column) -> Column:
    """Percent-decode a file URL once, keeping ``+`` and stray ``%``, then drop every ``file://``."""
    guarded = F.regexp_replace(location, "%(?![0-9A-Fa-f]{2})", "%25")
    guarded = F.replace(guarded, F.lit("+"), F.lit("%2B"))
    return F.replace(F.url_decode(guarded), F.lit(FILE_SCHEME), F.lit(""))


def xml_sanitize(text: Column, replacement: str = "?") -> Column:
    """Replace each character XML forbids with ``replacement``; null stays null."""
    return F.regexp_replace(text, XML_ILLEGAL, replacement)


def compilation_flag(text: Column) -> Column:
    """True only for the text ``true``; ``false``, other text and absence give false."""
    return F.coalesce(text == "true", F.lit(False))


def extinf_line(seconds: Column, name: Column, artist: Column) -> Column:
    """``#EXTINF:<seconds>,<name> - <artist>``; null when any part is null."""
    return F.concat(F.lit("#EXTINF:"), seconds.cast("string"), F.lit(","), name, F.lit(" - "), artist)


def xml_escape(text: Column) -> Column:
    """Escape the three characters XML text cannot hold literally."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    return F.replace(out, F.lit(">"), F.lit("&gt;"))
