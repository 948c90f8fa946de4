"""Column expressions that turn raw XML element content into text.

``xml_text`` removes inline tags (keeping their text), decodes character
references and trims white space, all as built-in expressions that stay inside
whole-stage code generation.

Entity decoding splits the text at ``&``; each following piece that starts with
a known reference (``name;``, ``#digits;`` or ``#xhex;``) has the reference
replaced by its character, every other piece gets its ``&`` back.  Splitting
once means a decoded ``&`` is never decoded again (``&amp;lt;`` stays ``&lt;``).
Named references are the HTML 4 set, which includes four of the five XML
names; ``apos`` completes the XML set.  Unknown names stay as written.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import trim_space

# Named character references: the HTML 4 table of the standard library plus XML's apos.
NAMED_REFERENCES = {**{name: chr(cp) for name, cp in name2codepoint.items()}, "apos": "'"}

_NAME = r"^([A-Za-z][A-Za-z0-9]*);"
_DECIMAL = r"^#0*([0-9]{1,7});"
_HEX = r"^#[xX]0*([0-9A-Fa-f]{1,6});"
_TAG = r"<[^>]*>"

# Markup in comments and CDATA sections is no markup: it hides behind private characters until tags are found.
_SECTION = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>"
_HIDDEN = {"<": "\ue000", ">": "\ue001", "&": "\ue002"}
_HIDDEN_MARKS = "(?s)\ue000!--.*?--\ue001|\ue000!\\[CDATA\\[|\\]\\]\ue001"


def _reference_map() -> Column:
    pairs = []
    for name, char in sorted(NAMED_REFERENCES.items()):
        pairs += [F.lit(name), F.lit(char)]
    return F.create_map(*pairs)


def code_point_char(cp: Column) -> Column:
    """The character of a Unicode code point (as a one-character string)."""
    return F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")


def _valid_code_point(cp: Column) -> Column:
    return (cp >= 1) & (cp <= 0x10FFFF) & ~((cp >= 0xD800) & (cp <= 0xDFFF))


def _decode_piece(piece: Column, refs: Column) -> Column:
    name = F.regexp_extract(piece, _NAME, 1)
    named = F.try_element_at(refs, name)
    dec = F.regexp_extract(piece, _DECIMAL, 1)
    dec_cp = dec.cast("bigint")
    hexa = F.regexp_extract(piece, _HEX, 1)
    hex_cp = F.conv(hexa, 16, 10).cast("bigint")
    return (F.when((name != "") & named.isNotNull(),
                   F.concat(named, F.substring(piece, F.length(name) + 2, 1 << 30)))
            .when((dec != "") & _valid_code_point(dec_cp),
                  F.concat(code_point_char(dec_cp), F.regexp_replace(piece, _DECIMAL, "")))
            .when((hexa != "") & _valid_code_point(hex_cp),
                  F.concat(code_point_char(hex_cp), F.regexp_replace(piece, _HEX, "")))
            .otherwise(F.concat(F.lit("&"), piece)))


def decode_references(text: Column) -> Column:
    """Replace character references with their characters; NULL stays NULL."""
    refs = _reference_map()
    pieces = F.transform(F.split(text, "&", -1),
                         lambda p, i: F.when(i == 0, p).otherwise(_decode_piece(p, refs)))
    return F.when(F.instr(text, "&") > 0, F.array_join(pieces, "")).otherwise(text)


def strip_tags(text: Column) -> Column:
    return F.regexp_replace(text, _TAG, "")


def hide_sections(text: Column) -> Column:
    """The text with the markup inside its comments and CDATA sections hidden from patterns."""
    hidden = F.zip_with(F.split(text, _SECTION, -1), F.regexp_extract_all(text, F.lit(_SECTION), 0), lambda before, section: F.concat(
        before, F.coalesce(F.translate(section, "".join(_HIDDEN), "".join(_HIDDEN.values())), F.lit(""))))
    return F.when(F.instr(text, "<!") > 0, F.array_join(hidden, "")).otherwise(text)


def show_sections(text: Column) -> Column:
    """Undo :func:`hide_sections`."""
    for mark, hidden in _HIDDEN.items():
        text = F.replace(text, F.lit(hidden), F.lit(mark))
    return text


def xml_text(raw: Column) -> Column:
    """Element content as text: tags and comments removed, references decoded, edges trimmed.

    CDATA sections keep their text as it is, if :func:`hide_sections` went before.
    """
    return trim_space(show_sections(decode_references(F.regexp_replace(strip_tags(raw), _HIDDEN_MARKS, ""))))
