"""Service names that people typed: the same name in another spelling, or with
a comment after it."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.functions.numbers import exact_sum, line_minutes, round_half_away
from minutebook.session import share_library

#: Latin letters that are typed for the Cyrillic ones that look the same.
LOOK_ALIKES = str.maketrans("aceiopxy", "асеіорху")


def fold_name(name: str | None) -> str | None:
    """``name`` without the differences that a reader doesn't see: decomposed
    letters, case, look-alike Latin letters and runs of white space."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFD", name).lower().translate(LOOK_ALIKES).split())


def name_starts(folded: str, longest: int) -> list[str]:
    """Every start of a folded text that can be a name of up to ``longest``
    characters: the whole text, and what ends before a character that belongs
    to no word, with at most one space between."""
    out = {folded} if len(folded) <= longest else set()
    for i, c in enumerate(folded[:longest + 2]):
        kind = unicodedata.category(c)
        if c != " " and kind[0] not in "LM" and kind != "Nd":
            end = i - 1 if folded[i - 1:i] == " " else i
            if end <= longest:
                out.add(folded[:end])
    return sorted(out - {""})


def match_uncatalogued_works(ledger: DataFrame, catalog: DataFrame, other_names: DataFrame) -> DataFrame:
    """The service meant by ledger works that ``catalog`` (``work``,
    ``minutes``) lacks: ``work, service, minutes, n_lines, lost_minutes``.

    A known name (from ``catalog`` or ``other_names``, one column ``name``) fits
    a work that it starts, up to a comment.  The longest one wins, and the work
    is listed if that is a service of ``catalog``; of several spellings there,
    the first in code-point order counts.  Only distinct names pass through
    Python.  Each work is looked up by its possible starts, an equality join.
    """
    share_library(ledger.sparkSession)

    @F.pandas_udf("string")
    def fold(names: pd.Series) -> pd.Series:
        return names.map(fold_name)

    services = (catalog.where("work IS NOT NULL").withColumn("folded", fold("work"))
                .groupBy("folded").agg(F.min(F.struct("work", "minutes")).alias("service")))
    others = other_names.select(F.col("name").cast("string")).where("name IS NOT NULL").distinct()
    known = (services.select("folded").unionByName(others.select(fold("name").alias("folded"))).distinct()
             .where("folded <> ''"))
    longest = known.agg(F.max(F.char_length("folded"))).first()[0] or 0

    @F.pandas_udf("array<string>")
    def starts(names: pd.Series) -> pd.Series:
        return names.map(lambda name: name_starts(fold_name(name), longest))

    works = ledger.select("work").where("work IS NOT NULL").distinct().join(catalog.select("work"), "work", "left_anti")
    winner = (works.select("work", F.explode(starts("work")).alias("folded")).join(known, "folded")
              .groupBy("work").agg(F.max_by("folded", F.char_length("folded")).alias("folded")))
    meant = winner.join(services, "folded").select("work", F.col("service.work").alias("service"), "service.minutes")
    return (ledger.select("work", "quantity").join(meant, "work").groupBy("work", "service", "minutes")
            .agg(F.count(F.lit(1)).alias("n_lines"), round_half_away(exact_sum(line_minutes())).alias("lost_minutes")))
