"""Text normalisation as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CASED_LETTER = r"\p{Lu}\p{Ll}\p{Lt}"
# Alternating runs: cased letters, or anything else.
_RUNS = rf"[{CASED_LETTER}]+|[^{CASED_LETTER}]+"

# Letters whose title case is two or three letters (Unicode special casing):
# the German sharp s and the Latin ligatures.
MULTI_LETTER_TITLE_CASE = {
    "ß": "Ss", "ﬀ": "Ff", "ﬁ": "Fi", "ﬂ": "Fl", "ﬃ": "Ffi", "ﬄ": "Ffl", "ﬅ": "St", "ﬆ": "St",
}

# Values that CSV readers conventionally treat as missing (pandas' defaults).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of cased letters, lower-case the rest.

    Any character that is not a cased letter (space, apostrophe, hyphen, digit)
    ends a run, so ``o'neil mc-DONALD`` becomes ``O'Neil Mc-Donald`` and
    ``3dca7b`` becomes ``3Dca7B``. Other characters are kept; null stays null.
    A first letter takes its title-case form, which for a few letters is longer
    (``ß`` gives ``Ss``). Unlike ``initcap`` alone, which only starts words
    after spaces.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_RUNS), 0)
    special = F.create_map(*[F.lit(x) for kv in MULTI_LETTER_TITLE_CASE.items() for x in kv])

    def first_letter(r: Column) -> Column:
        first = F.substring(r, 1, 1)
        return F.coalesce(F.element_at(special, first), F.initcap(first))

    def rest_lowered(r: Column) -> Column:
        # Lower-case the whole run so a final sigma sees its context, then drop
        # the lower-cased first letter (which may itself be two characters).
        skip = F.length(F.lower(F.substring(r, 1, 1)))
        return F.substring(F.lower(r), skip + 1, 1 << 30)

    recased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(f"^[{CASED_LETTER}]"), F.concat(first_letter(r), rest_lowered(r))
        ).otherwise(r),
    )
    return F.array_join(recased, "")


def first_whole_number(c: Column | str) -> Column:
    """First run of ASCII digits as a bigint; no digits (or overflow) gives null.

    Signs, fractions and units are ignored: ``-1.5 days`` gives 1.
    """
    return F.regexp_extract(_col(c), r"([0-9]+)", 1).try_cast("bigint")


def null_if_token(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null when the value equals one of ``tokens`` exactly, else the value."""
    s = _col(c)
    return F.when(~s.isin(list(tokens)), s)
