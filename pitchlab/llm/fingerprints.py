"""Document fingerprints that tell which paragraphs two versions do not share.

A fingerprint is an invertible Bloom lookup table: every paragraph's digest falls into three
of its cells, each of which holds a count, the digests' exclusive-or and that of their check
values. Two tables subtract cell by cell; what both documents hold cancels out, and the rest
is read back from cells with a single digest, which is removed from its other cells in turn.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitchlab.llm.tables import read_table

#: A line; long ones are cut at the first end of a sentence after 200 characters, or after 600.
PARAGRAPH = r"[^\n]{1,200}[^.!?\n]{0,400}[.!?]*\n*|\n+"
#: Cells of one table in three rows, and the digests per table to aim at.
CELLS, ROW, LOAD = 12, 4, 5
RETRIES = 16
CELL = "struct<n:int,key:bigint,check:int>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Name an expression, so that it is computed once."""
    return F.transform(F.array(value), use)[0]


def _cell(n: Column, key: Column, check: Column) -> Column:
    return F.struct(n.alias("n"), key.alias("key"), check.alias("check")).cast(CELL)


def _cells_of(key: Column) -> Column:
    """The three cells that a digest falls into, one in each row, as a bit mask."""
    masks = F.array(*(F.lit(sum(1 << (row * ROW + at) for row, at in enumerate((n % ROW, n // ROW % ROW, n // ROW**2)))) for n in range(ROW**3)))
    return masks[F.pmod(F.hash(key), F.lit(ROW**3))]


def paragraphs(text: Column) -> Column:
    """Digests of the different paragraphs of a text."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(p)))


def _table(digests: Column) -> Column:
    """Cells of one table."""
    placed = F.transform(digests, lambda key: F.struct(key.alias("key"), F.hash(key, F.lit(1)).alias("check"), _cells_of(key).alias("cells")))
    return _with(
        placed,
        lambda keys: F.transform(
            F.sequence(F.lit(0), F.lit(CELLS - 1)),
            lambda cell: F.aggregate(
                keys,
                _cell(F.lit(0), F.lit(0), F.lit(0)),
                lambda s, k: F.when(
                    F.getbit(k["cells"], cell) == 1,
                    _cell(s["n"] + 1, s["key"].bitwiseXOR(k["key"]), s["check"].bitwiseXOR(k["check"])),
                ).otherwise(s),
            ),
        ),
    )


def _part(digests: Column, parts: Column, number: Column) -> Column:
    return F.filter(digests, lambda key: F.pmod(key, parts) == number)


def sketch(digests: Column, tables: Column) -> Column:
    """The fingerprint as an array of tables; each digest belongs to one of them."""
    return F.transform(F.sequence(F.lit(0), tables - 1), lambda part: _table(_part(digests, tables, part)))


def _subtracted(ours: Column, theirs: Column) -> Column:
    return F.zip_with(
        ours,
        theirs,
        lambda a, b: _cell(a["n"] - b["n"], a["key"].bitwiseXOR(b["key"]), a["check"].bitwiseXOR(b["check"])),
    )


def _peeled(cells: Column) -> Column:
    """Number of digests read back from a subtracted table, or -1 if some remain."""

    def removed(state: Column, single: Column, cells_of: Column) -> Column:
        cleared = F.transform(
            state["cells"],
            lambda cell, at: F.when(
                F.getbit(cells_of, at) == 1,
                _cell(
                    cell["n"] - single["n"],
                    cell["key"].bitwiseXOR(single["key"]),
                    cell["check"].bitwiseXOR(single["check"]),
                ),
            ).otherwise(cell),
        )
        return F.struct(cleared.alias("cells"), (state["found"] + 1).alias("found"), F.lit(True).alias("open"))

    def step(state: Column, _: Column) -> Column:
        singles = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["check"] == F.hash(c["key"], F.lit(1))))
        ended = F.struct(state["cells"].alias("cells"), state["found"].alias("found"), F.lit(False).alias("open"))

        def next_state(found: Column) -> Column:
            single = F.get(found, F.lit(0))
            return F.when(F.size(found) > 0, _with(_cells_of(single["key"]), lambda c: removed(state, single, c))).otherwise(ended)

        return F.when(state["open"], _with(singles, next_state)).otherwise(state)

    kind = f"struct<cells:array<{CELL}>,found:int,open:boolean>"
    start = F.struct(cells.alias("cells"), F.lit(0).alias("found"), F.lit(True).alias("open")).cast(kind)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(CELLS + 1)),
        start,
        lambda state, turn: step(state, turn).cast(kind),
        lambda state: F.when(F.exists(state["cells"], lambda c: (c["n"] != 0) | (c["key"] != 0)), -1).otherwise(state["found"]),
    )


def _read_back(ours: Column, theirs: Column) -> Column:
    """Number of digests that only one of two small sets has; doubles the tables while they cannot be read."""

    def attempt(tables: Column) -> Column:
        # A digest's later bits choose the table, as its remainder has chosen the set.
        def of(digests: Column, n: Column) -> Column:
            return F.filter(digests, lambda key: F.pmod(F.shiftright(key, 32), tables) == n)

        counts = F.transform(F.sequence(F.lit(0), tables - 1), lambda n: _peeled(_subtracted(_table(of(ours, n)), _table(of(theirs, n)))))
        return _with(
            counts,
            lambda c: F.when(F.exists(c, lambda n: n < 0), F.lit(-1)).otherwise(F.aggregate(c, F.lit(0), lambda s, n: s + n)),
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(RETRIES)),
        _peeled(_subtracted(_table(ours), _table(theirs))),
        lambda found, turn: F.when(found >= 0, found).otherwise(attempt(F.pow(F.lit(2), turn).cast("int"))),
    )


def differing(ours: Column, theirs: Column) -> Column:
    """How many paragraphs only one of two documents has, read back from their subtracted fingerprints.

    Both fingerprints get a table for every ``LOAD`` paragraphs of the two documents. Where one
    holds too many to be read, it is made again as twice as many.
    """
    tables = F.greatest(F.lit(1), F.ceil((F.size(ours) + F.size(theirs)) / LOAD)).cast("int")
    return _with(
        tables,
        lambda count: F.aggregate(
            F.transform(F.sequence(F.lit(0), count - 1), lambda n: _with(F.struct(_part(ours, count, n).alias("a"), _part(theirs, count, n).alias("b")), lambda p: _read_back(p["a"], p["b"]))),
            F.lit(0),
            lambda total, found: total + found,
        ),
    )


def likeness(ours: Column, theirs: Column) -> Column:
    """Share of the paragraphs of both documents that both have; 1 for two empty ones."""
    total = F.size(ours) + F.size(theirs)
    return F.when(total == 0, F.lit(1.0)).otherwise(1 - differing(ours, theirs) / total)


def fingerprint(digests: Column) -> Column:
    """The fingerprint as text: its tables' cells in order, an empty one as nothing."""
    tables = F.greatest(F.lit(1), F.ceil(F.size(digests) / LOAD)).cast("int")
    def cell(c: Column) -> Column:
        return F.when(c["n"] == 0, "").otherwise(F.concat_ws(":", c["n"], F.hex(c["key"]), F.hex(c["check"])))

    return F.array_join(F.transform(F.flatten(sketch(digests, tables)), cell), ",")


def with_next_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, text and ``next_text``: that of the document with the next larger id; the first one's for the last.

    Ids are dealt into ranges of about equal size. Each range gets a copy of the document that
    follows it, so that one shuffle of the texts is enough.
    """
    docs = docs.select(id_column, text_column)
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.stat.approxQuantile(id_column, [k / ranges for k in range(1, ranges)], 0.1 / ranges)
    limits = F.array(*(F.lit(int(c)) for c in sorted(set(cuts)))) if cuts else F.array().cast("array<bigint>")
    dealt = docs.withColumn("range", F.size(F.filter(limits, lambda c: c < F.col(id_column))))
    order = Window.orderBy("range")  # over one row for each range
    firsts = dealt.groupBy("range").agg(F.min(id_column).alias("first"))
    follows = firsts.select(
        F.col("range").alias("before"), F.coalesce(F.lead("first").over(order), F.min("first").over(Window.partitionBy())).alias("follower")
    )
    copies = dealt.join(F.broadcast(follows), F.col(id_column) == F.col("follower"))
    copies = copies.withColumn("range", F.col("before")).select(*dealt.columns, F.lit(True).alias("copy"))
    within = Window.partitionBy("range").orderBy("copy", id_column)
    both = dealt.withColumn("copy", F.lit(False)).unionByName(copies)
    return both.withColumn("next_text", F.lead(text_column).over(within)).where("not copy").drop("copy", "range")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they and the next document are.

    The edited version has the text's second half replaced by the beginning of the next document.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = with_next_text(docs).select(
        "doc_id",
        length.cast("long").alias("n_chars"),
        "text",
        "next_text",
        F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half)).alias("edited"),
    )
    digests = edited.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        *(paragraphs(F.col(name)).alias(f"{name}_parts") for name in ("text", "edited", "next_text")),
    )
    own, other, following = F.col("text_parts"), F.col("edited_parts"), F.col("next_text_parts")
    return digests.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(own).alias("fingerprint"),
        fingerprint(other).alias("edited_fingerprint"),
        likeness(own, other).alias("near_edited"),
        likeness(own, following).alias("near_next"),
    )
