"""Colour bins, score bands, ownership styles and marker labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten bin colours, red (lowest scores) to blue (highest), bin 0 first.
PALETTE = ("#FF0000", "#FF4000", "#FF8000", "#FFB000", "#FFD700",
           "#B8FF00", "#80FF00", "#00FF80", "#0080FF", "#0040FF")
BINS = len(PALETTE)

# Fixed score bands: at least 250 is green, at least 200 orange, else red.
GREEN_FROM = 250.0
ORANGE_FROM = 200.0

# Ownership styles: exactly 'Enskild' is drawn as a diamond, anything else as a circle.
PRIVATE_TYPE = "Enskild"
MUNICIPAL_TYPE = "Kommunal"
PRIVATE_LABEL = "Private (Enskild)"
MUNICIPAL_LABEL = "Municipal (Kommunal)"

MAX_MERIT = 340


def normalize_score(value: Column, lo: Column, hi: Column) -> Column:
    """(v - lo) / (hi - lo) in double precision; 0 when the range is empty."""
    return F.when(hi == lo, F.lit(0.0)).otherwise((value - lo) / (hi - lo))


def score_bucket(value: Column, lo: Column, hi: Column) -> Column:
    """Equal-width bin 0..9: min(floor(normalized * 10), 9), divided first."""
    return F.least(F.floor(normalize_score(value, lo, hi) * BINS), F.lit(BINS - 1)).cast("int")


def bucket_color(bucket: Column) -> Column:
    return F.get(F.array(*[F.lit(c) for c in PALETTE]), bucket)


def threshold_band(value: Column) -> Column:
    return (F.when(value >= GREEN_FROM, F.lit("green"))
            .when(value >= ORANGE_FROM, F.lit("orange"))
            .otherwise(F.lit("red")))


def ownership_shape(school_type: Column) -> Column:
    return F.when(school_type.eqNullSafe(PRIVATE_TYPE), F.lit("diamond")).otherwise(F.lit("circle"))


def ownership_label(school_type: Column) -> Column:
    return (F.when(school_type.eqNullSafe(PRIVATE_TYPE), F.lit(PRIVATE_LABEL))
            .otherwise(F.lit(MUNICIPAL_LABEL)))


def plain_number(value: Column, decimals: int) -> Column:
    """Fixed decimals, half to even on the exact binary value, no separators."""
    return F.regexp_replace(F.format_number(value, decimals), ",", "")


def escape_html(text: Column) -> Column:
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    return F.replace(out, F.lit(">"), F.lit("&gt;"))


def shown_text(text: Column) -> Column:
    """Escaped text for a label; a missing value prints as 'nan'."""
    return escape_html(F.coalesce(text, F.lit("nan")))


def ranked_popup(rank: Column, total: Column, name: Column, merit: Column,
                 municipality: Column, address: Column) -> Column:
    """The ranked marker label, fields joined by <br>."""
    r = rank.cast("string")
    return F.concat(
        F.lit("<b>#"), r, F.lit(" - "), shown_text(name), F.lit("</b><br>Merit: "),
        plain_number(merit, 1), F.lit(f"/{MAX_MERIT}<br>Rank: "), r, F.lit(" of "),
        total.cast("string"), F.lit(" in Sweden<br>Municipality: "), shown_text(municipality),
        F.lit("<br>Address: "), shown_text(address))


def legend_label(start: Column, end: Column) -> Column:
    return F.concat(plain_number(start, 0), F.lit(" - "), plain_number(end, 0))


# Marker styles of the maps: (popup layout, ranked, typed).
MARKER_STYLES = ("merit", "ranked", "typed", "typed_ranked", "plain")


def popup(style: str, *, name: Column, merit: Column, municipality: Column, address: Column,
          rank: Column | None = None, total: Column | None = None,
          type_label: Column | None = None) -> Column:
    """The marker label of one map style, fields joined by <br>.

    merit: bold name, score, municipality, address.  ranked: bold '#r - name',
    score, 'Rank: r of N in Sweden', municipality, address.  typed and
    typed_ranked: as those two with 'Type: <label>' second.  plain: name, the
    score as a plain number, the bare address.
    """
    if style == "plain":
        return F.concat(shown_text(name), F.lit("<br>Merit: "), merit.cast("string"),
                        F.lit("<br>"), shown_text(address))
    ranked = style in ("ranked", "typed_ranked")
    head = (F.concat(F.lit("<b>#"), rank.cast("string"), F.lit(" - "), shown_text(name),
                     F.lit("</b>")) if ranked
            else F.concat(F.lit("<b>"), shown_text(name), F.lit("</b>")))
    parts = [head]
    if style in ("typed", "typed_ranked"):
        parts += [F.lit("<br>Type: "), type_label]
    parts += [F.lit("<br>Merit: "), plain_number(merit, 1), F.lit(f"/{MAX_MERIT}")]
    if ranked:
        parts += [F.lit("<br>Rank: "), rank.cast("string"), F.lit(" of "), total.cast("string"),
                  F.lit(" in Sweden")]
    parts += [F.lit("<br>Municipality: "), shown_text(municipality), F.lit("<br>Address: "),
              shown_text(address)]
    return F.concat(*parts)
