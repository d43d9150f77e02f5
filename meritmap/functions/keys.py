"""Lookup keys and the ordered geocoder queries tried for an address."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meritmap.functions.scores import WHITE

COUNTRY = "Sweden"
# Words the legacy coordinate cache writes for a missing address and a
# missing municipality.
MISSING_ADDRESS = "None"
MISSING_MUNICIPALITY = "nan"
KEY_SEPARATOR = "|"


def has_text(c: Column) -> Column:
    """Non-null and not the empty string (white space counts as text)."""
    return c.isNotNull() & (c != "")


def lookup_key(address: Column, municipality: Column) -> Column:
    """'address|municipality' as the legacy cache writes it.

    A null or empty address is written 'None' and a null municipality 'nan', so
    a real address 'None' shares its key with a missing one.
    """
    return F.concat(F.coalesce(F.nullif(address, F.lit("")), F.lit(MISSING_ADDRESS)),
                    F.lit(KEY_SEPARATOR),
                    F.coalesce(municipality, F.lit(MISSING_MUNICIPALITY)))


def first_word(address: Column) -> Column:
    """The first run of non-white-space characters after leading white space."""
    word = F.regexp_extract(address, rf"(?U)^{WHITE}*([^\s\x1c-\x1f]+)", 1)
    return F.nullif(word, F.lit(""))


def geocode_candidates(address: Column, municipality: Column, with_street: bool = False,
                       country: str = COUNTRY) -> Column:
    """Ordered candidate queries as ``array<struct<priority:int, query:string>>``.

    With an address: 'a, m, C', 'a, C', ('w, m, C' with the street step), 'm, C'.
    Without one: only 'm, C'.  A candidate that would contain a null
    municipality is left out and the rest are numbered from 1.
    """
    tail = F.lit(f", {country}")
    full = F.concat(address, F.lit(", "), municipality, tail)
    addr_only = F.concat(address, tail)
    town = F.concat(municipality, tail)
    steps = [full, addr_only]
    if with_street:
        steps.append(F.concat(first_word(address), F.lit(", "), municipality, tail))
    steps.append(town)
    queries = F.when(has_text(address), F.array(*steps)).otherwise(F.array(town))
    present = F.filter(queries, lambda q: q.isNotNull())
    return F.transform(present, lambda q, i: F.struct((i + 1).cast("int").alias("priority"),
                                                      q.alias("query")))
