"""Column expressions for the 72-field impression log line.

A log line holds one impression as comma-separated fields, with no quoting:

    0 product name, 1 category, 2 subcategory,
    3-15 age one-hot (13 slots), 16-18 gender one-hot (3 slots),
    19-69 geo one-hot (51 slots), 70 unused flag, 71 click.

Every function here returns a ``Column`` built from native Spark
expressions, so decoding stays inside whole-stage code generation and no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of one record: number of fields, and (first field, slot count) of
# each one-hot block, with the position of the click field.
FIELD_COUNT = 72
AGE_BLOCK = (3, 13)
GENDER_BLOCK = (16, 3)
GEO_BLOCK = (19, 51)
CLICK_FIELD = 71
BLOCKS = {"age": AGE_BLOCK, "gender": GENDER_BLOCK, "geo": GEO_BLOCK}

# A strict integer: optional sign, then ASCII digits only, nothing else.
# \A and \z anchor the whole text (a plain $ would also accept a final CR).
STRICT_INT = r"\A[+-]?[0-9]+\z"

# Characters stripped from both ends of the click field and lenient slots.
BLANKS = " \t\r"

# A whole line that has exactly 72 fields and strict integers in fields
# 3 to 69: three free fields, 67 integer fields, then two free fields.
_SLOT_FIELDS = GEO_BLOCK[0] + GEO_BLOCK[1] - AGE_BLOCK[0]
VALID_LINE = (
    r"\A[^,]*,[^,]*,[^,]*"
    + r"(?:,[+-]?[0-9]+){" + str(_SLOT_FIELDS) + "}"
    + r",[^,]*,[^,]*\z"
)


def split_fields(line: Column) -> Column:
    """Split at every comma, keeping empty fields (an empty line gives [''])."""
    return F.split(line, ",", -1)


def field(fields: Column, pos: int) -> Column:
    """Field at 0-based ``pos``; null when the line is shorter."""
    return F.get(fields, pos)


def empty_as_null(c: Column) -> Column:
    return F.when(c != "", c)


def strict_int(c: Column, strip: bool = False) -> Column:
    """The field as a long if it is a strict integer (optionally after
    stripping blanks and CR at both ends), else null."""
    v = F.trim(c, F.lit(BLANKS)) if strip else c
    return F.when(v.rlike(STRICT_INT), v.try_cast("bigint"))


# Columns added by ``with_parsed``: the fields, the reject reason, and for each
# block the place of its slot in a tidy line (see there).
FIELDS = "_fields"
REJECT = "_reject"
_PLACES = {block: f"_{block}_place" for block in BLOCKS}
_HEAD, _GAPS = "_head", "_gaps"

# Fields 3 to 69 with no slot set, each with the comma that ends it.
_UNSET = "0," * _SLOT_FIELDS


def reject_reason(line: Column, fields: Column | None = None) -> Column:
    """'width' when the line does not have exactly 72 fields, else 'slot'
    when a one-hot field is not a strict integer, else null."""
    width = F.size(split_fields(line) if fields is None else fields)
    return (
        F.when(width != FIELD_COUNT, F.lit("width"))
        .when(~line.rlike(VALID_LINE), F.lit("slot"))
    )


def with_parsed(df, line: str = "line"):
    """Adds the fields and the reject reason of each line as columns, for the
    functions below. Computed once here, the generated code evaluates them
    once per row instead of once per use.

    Nearly every line is tidy: 72 fields, each slot a plain ``0`` or ``1``,
    and one ``1`` in every block. The text before each ``1`` then tells which
    slot it is. So a tidy line is split into its three names and the rest
    only; splitting off all 72 fields and matching ``VALID_LINE``, as other
    lines need, takes several times as long.
    """
    text, rest, gaps = F.col(line), field(F.col(_HEAD), 3), F.col(_GAPS)
    found = df.withColumn(_HEAD, F.split(text, ",", 4)).withColumn(_GAPS, F.split(rest, "1", 5))
    tidy = F.startswith(F.replace(rest, F.lit("1"), F.lit("0")), F.lit(_UNSET)) \
        & (F.octet_length(rest) - F.octet_length(F.substring_index(rest, ",", -2)) == len(_UNSET))
    at = F.octet_length(field(gaps, 0))  # where the next 1 stands; past the end after the last
    places = {}
    for i, (block, (start, width)) in enumerate(BLOCKS.items(), 1):
        first = 2 * (start - AGE_BLOCK[0])
        tidy &= (at >= first) & (at < first + 2 * width)
        places[block] = F.shiftright(at - first, 1) + 1
        at = at + 1 + F.octet_length(field(gaps, i))
    tidy &= at >= len(_UNSET)
    return (found.withColumn("_tidy", F.coalesce(tidy, F.lit(False)))
            .withColumns({_PLACES[block]: F.when(F.col("_tidy"), place) for block, place in places.items()}
                         | {FIELDS: F.when(F.col("_tidy"), F.col(_HEAD)).otherwise(split_fields(text))})
            .withColumn(REJECT, F.when(~F.col("_tidy"), reject_reason(text, F.col(FIELDS))))
            .drop(_HEAD, _GAPS, "_tidy"))


def parsed_fields() -> Column:
    """The fields of a parsed line; those after the third are one text if it is tidy."""
    return F.col(FIELDS)


def parsed_reason() -> Column:
    return F.col(REJECT)


def _place(block: str) -> Column:
    """The place (from 1) of the slot set in a block of a tidy line, else null."""
    return F.col(_PLACES[block])


def _slots(fields: Column, block: str) -> Column:
    """The texts of a block's slots in a line that is not tidy; fewer where it is shorter."""
    start, width = BLOCKS[block]
    return F.slice(fields, start + 1, width)


def block_sum(fields: Column, block: str, base: int = 1, lenient: bool = False) -> Column:
    """Weighted sum of a one-hot block: slot k (1-based) weighs k - 1 + base.

    This is a sum, not an argmax: an all-zero block gives 0 and several set
    slots add up. With ``lenient`` each slot is read after stripping blanks,
    and the sum is null when any slot is absent or not an integer; otherwise
    the slots are assumed already validated.

    Lines that are not tidy are read by whole-array functions: an expression
    for every slot would make the generated code so long that the JVM only
    interprets it, some thirty times slower.
    """
    slots = _slots(fields, block)
    value = (lambda x: strict_int(x, strip=True)) if lenient else (lambda x: x.try_cast("bigint"))
    total = F.aggregate(F.transform(slots, lambda x, i: value(x) * (i + base)),
                        F.lit(0).cast("bigint"), lambda a, b: a + b)
    return (F.when(_place(block).isNotNull(), _place(block) - 1 + base)
            .when(F.size(slots) == BLOCKS[block][1], total.try_cast("int")))


def slots_set(fields: Column, block: str) -> Column:
    """Number of slots in a block whose value is not 0."""
    return F.when(_place(block).isNotNull(), 1).otherwise(
        F.size(F.filter(_slots(fields, block), lambda x: x.try_cast("bigint") != 0)))


def is_clean_one_hot(fields: Column, block: str) -> Column:
    """Exactly one slot is 1 and all others are 0."""
    slots = _slots(fields, block)
    count = lambda n: F.size(F.filter(slots, lambda x: x.try_cast("bigint") == n))
    return _place(block).isNotNull() | ((count(1) == 1) & (count(0) == BLOCKS[block][1] - 1))


def click(fields: Column) -> Column:
    """Click field stripped of blanks and CR, as an int if it is a strict
    integer, else null."""
    text = F.when(_place("age").isNotNull(), F.substring_index(field(fields, 3), ",", -1)) \
        .otherwise(field(fields, CLICK_FIELD))
    return strict_int(text, strip=True).try_cast("int")


def day_of_source(src_file: Column) -> Column:
    """Impression day named by the ``yyyyMMdd00`` folder of a log file path."""
    folder = F.regexp_extract(src_file, r"([0-9]{8})[0-9]{2}/[^/]*$", 1)
    # As yyyy-MM-dd, which casts faster than a date parsed by a pattern. Hyphens are put in from
    # the right; naming the folder once for each part would match the path three times.
    return F.overlay(F.overlay(folder, F.lit("-"), 7, 0), F.lit("-"), 5, 0).try_cast("date")


def impression_id(src_file: Column, line_no: Column) -> Column:
    """Stable impression id: ``src_file:line_no``."""
    return F.concat(src_file, F.lit(":"), line_no.cast("string"))


def seeded_draw(key: Column, seed: int = 42) -> Column:
    """Uniform draw in [0, 1) from the md5 of ``'<seed>:' || key``: the first
    8 hex digits as an unsigned 32-bit integer, divided by 2^32.

    Deterministic per key, so a rerun or a recomputed task keeps exactly the
    same rows.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
