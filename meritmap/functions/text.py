"""Visible text of HTML pages and address extraction from that text.

Everything runs in the JVM.  One regular expression removes markup in document
order: comments, script and style elements with their contents (so that an
'Adress:' inside them never reaches the text), declarations, processing
instructions and tags.  Character references are decoded last,
after tag removal, following the HTML5 rules: the named references come from
the standard library's HTML5 table, numeric references become their code
point (with the HTML5 replacements for invalid ones).
"""

from __future__ import annotations

import codecs
import html.entities
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritmap.functions.scores import WHITE, strip_white

# Everything that is not text, in document order: comments; script and style
# elements with all that is in them, or up to the end of the page if they are
# not closed; declarations and processing instructions; and tags, whose
# attribute values may hold '>' if they are quoted after a '='.  (An
# unterminated comment stays text, as in the standard parser.)
MARKUP = (r"""(?s)<(?:!--.*?-->"""
          r"""|((?i:script|style))(?=[\s/>])[^>]*+>(?:.*?</(?i:\1)\s*+>|.*+\z)"""
          r"""|[!?][^>]*+>"""
          r"""|/?[A-Za-z][^\s/>]*+[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+>"""
          r"""|/>)""")

LABEL = "Adress"
# The fallback: the label, an optional colon, any white space (newlines
# included), then the rest of a line.
LABEL_PATTERN = rf"(?U)Adress:?{WHITE}*([^\n]+)"

# ----------------------------------------------------- character references

# Named references as the HTML5 standard lists them (with their ';'), plus
# the legacy names that are also recognised without one.
NAMED_REFERENCES = html.entities.html5
LEGACY_NAMES = sorted((k for k in NAMED_REFERENCES if not k.endswith(";")),
                      key=lambda k: (-len(k), k))
# A reference name: up to 32 characters that are not white space or '<&#;'.
REFERENCE_NAME = r"^([^\t\n\f <&#;]{1,32};?)"
LEGACY_PREFIX = "^(" + "|".join(LEGACY_NAMES) + ")"
DECIMAL_REFERENCE = r"^#([0-9]+);?"
HEX_REFERENCE = r"^#[xX]([0-9a-fA-F]+);?"
MAX_CODE_POINT = 0x10FFFF
REPLACEMENT = "\ufffd"


def _c1_replacements() -> dict[int, str]:
    """Code points 0x80-0x9F read as windows-1252, as HTML5 prescribes.

    The five positions windows-1252 leaves undefined keep their own code point.
    """
    out = {}
    for n in range(0x80, 0xA0):
        try:
            out[n] = codecs.decode(bytes([n]), "cp1252")
        except UnicodeDecodeError:
            out[n] = chr(n)
    return out


def _named_reference(name: Column) -> Column:
    """The text of a named reference, or null.

    A map is searched entry by entry, so there is one for each two first characters.
    """
    by_start: dict[str, dict[str, str]] = {}
    for known, value in NAMED_REFERENCES.items():
        by_start.setdefault(known[:2], {})[known] = value
    maps = F.from_json(F.lit(json.dumps(by_start, ensure_ascii=False)), "map<string,map<string,string>>")
    return F.try_element_at(F.try_element_at(maps, F.substring(name, 1, 2)), name)


def _c1_map() -> Column:
    return F.from_json(F.lit(json.dumps({str(k): v for k, v in _c1_replacements().items()})),
                       "map<string,string>")


def _char_of(code: Column) -> Column:
    """The character of a code point (UTF-32 big-endian bytes decoded)."""
    return F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")


def _dropped_code_point(n: Column) -> Column:
    """Control characters and non-characters that a reference may not produce."""
    return (n.between(0x1, 0x8) | (n == 0xB) | n.between(0xE, 0x1F) | n.between(0x7F, 0x9F)
            | n.between(0xFDD0, 0xFDEF) | (n.bitwiseAND(0xFFFE) == 0xFFFE))


def _numeric_piece(piece: Column) -> Column:
    """Decoded text of a piece starting with a numeric reference, else null."""
    dec = F.regexp_extract(piece, DECIMAL_REFERENCE, 1)
    hexa = F.regexp_extract(piece, HEX_REFERENCE, 1)
    is_dec = dec != ""
    ref = F.when(is_dec, F.regexp_extract(piece, r"^(#[0-9]+;?)", 1)).otherwise(
        F.regexp_extract(piece, r"^(#[xX][0-9a-fA-F]+;?)", 1))
    digits = F.regexp_replace(F.when(is_dec, dec).otherwise(hexa), "^0+", "")
    value = F.when(digits == "", F.lit(0).cast("bigint")).when(
        is_dec, digits.try_cast("bigint")).otherwise(
        F.conv(digits, 16, 10).try_cast("bigint"))
    too_big = (F.length(digits) > 8) | (value > MAX_CODE_POINT)
    text = (F.when(too_big | value.between(0xD800, 0xDFFF) | (value == 0), F.lit(REPLACEMENT))
            .when(value == 0xD, F.lit("\r"))
            .when(value.between(0x80, 0x9F), F.try_element_at(_c1_map(), value.cast("string")))
            .when(_dropped_code_point(value), F.lit(""))
            .otherwise(_char_of(value)))
    rest = F.substring(piece, F.length(ref) + 1, 1 << 30)
    return F.when(is_dec | (hexa != ""), F.concat(text, rest))


def _named_piece(piece: Column) -> Column:
    """Decoded text of a piece starting with a named reference (or '&' kept)."""
    name = F.regexp_extract(piece, REFERENCE_NAME, 1)
    full = _named_reference(name)
    legacy = F.regexp_extract(piece, LEGACY_PREFIX, 1)
    return (F.when(full.isNotNull(),
                   F.concat(full, F.substring(piece, F.length(name) + 1, 1 << 30)))
            .when(legacy != "", F.concat(_named_reference(legacy),
                                         F.substring(piece, F.length(legacy) + 1, 1 << 30)))
            .otherwise(F.concat(F.lit("&"), piece)))


def decode_references(text: Column) -> Column:
    """Decode named and numeric character references (HTML5 rules), in the JVM.

    The text is split at every '&'; each piece after an '&' starts with at
    most one reference, which is decoded on its own.
    """
    pieces = F.split(text, "&", -1)
    tail = F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(1))),
                       lambda p: F.coalesce(_numeric_piece(p), _named_piece(p)))
    decoded = F.concat(F.get(pieces, 0), F.array_join(tail, ""))
    return F.when(F.instr(text, "&") > 0, decoded).otherwise(text)


def strip_markup(doc: Column) -> Column:
    """Remove comments, script/style contents, declarations and tags (no decoding)."""
    return F.regexp_replace(doc, MARKUP, "")


def page_text(doc: Column) -> Column:
    """The character data of an HTML document, references decoded.

    For use on one column; :func:`with_page_text` computes the same in two
    projections so that the markup is stripped once per page.
    """
    return decode_references(strip_markup(doc))


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as column ``name``, evaluated once per row.

    The optimizer merges adjacent projections and would copy an expensive
    expression into every place a later expression reads it; producing the
    value from a one-element ``explode`` makes it a plain column instead.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_page_text(df: DataFrame, html_col: str, text_col: str) -> DataFrame:
    """Add the page text of ``html_col`` as ``text_col``.

    Markup is stripped once, and references are decoded once, per page, even
    though the decoding and the later address extraction read their input
    several times.
    """
    plain = computed_once(df, "_plain", strip_markup(F.col(html_col)))
    return computed_once(plain, text_col, decode_references(F.col("_plain"))).drop("_plain")


# A line that strips to exactly 'Adress', then a line that strips to more
# than three characters; lines end at '\n' only (the d flag), and white space
# inside a line never includes '\n'.
LINE_WHITE = r"[\s\x1c-\x1f&&[^\n]]"
NOT_WHITE = r"[^\s\x1c-\x1f]"
LABEL_LINE_PATTERN = (rf"(?dmU)^{LINE_WHITE}*Adress{LINE_WHITE}*\n{LINE_WHITE}*"
                      rf"({NOT_WHITE}[^\n]{{2,}}{NOT_WHITE}){LINE_WHITE}*$")


def value_after_label(text: Column) -> Column:
    """The stripped line after the first line reading exactly 'Adress' whose
    follower is longer than three characters; null when there is none.

    One multiline regular expression finds it: a match can only begin at a
    label line, and the first match in the text is the first qualifying label.
    """
    return F.when(text.rlike(LABEL_LINE_PATTERN), F.regexp_extract(text, LABEL_LINE_PATTERN, 1))


def value_by_pattern(text: Column) -> Column:
    """Text after the first 'Adress' (optional colon), stripped; may be ''.

    Null when the pattern does not occur, which is told apart from an empty
    capture by testing for a match first.
    """
    return F.when(text.rlike(LABEL_PATTERN),
                  strip_white(F.regexp_extract(text, LABEL_PATTERN, 1)))


def extract_address(text: Column) -> Column:
    """The label-line answer first, the pattern answer second."""
    return F.coalesce(value_after_label(text), value_by_pattern(text))
