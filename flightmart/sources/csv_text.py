"""CSV files landed as tables of lines: reassemble records and split fields.

A landed file is a set of rows (file_name, line_no, line). A double-quoted
field may hold a line break, so a record can span lines. A line continues
the record before it exactly when the number of quote characters in all
earlier lines of its file is odd.

That parity, and each record's number, are running totals over the lines
of a file. They are computed as blocked prefix sums: lines are cut into
blocks of ``block_lines`` consecutive line numbers, running totals are taken
inside each block (a window over one block, never a whole file), and a small
table of per-block totals supplies each block's offset. A file of any size
is therefore spread over many tasks.

A file whose quotes are odd in number has no end to its last quoted field.
Its totals show that before any line is regrouped, so such a file is reported
with the line of its last odd quote, or left out, and never gathered as one
record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_LINES = 1 << 16
SMALL_HEADERS = 32 << 20


def _odd_quotes(line: Column) -> Column:
    return F.pmod(F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit(""))), F.lit(2)).cast("int")


def unclosed_files(lines: DataFrame) -> DataFrame:
    """Each file of ``lines`` (file_name) and whether its quotes are odd in number (unclosed_quote)."""
    return lines.groupBy("file_name").agg((F.pmod(F.sum(_odd_quotes(F.col("line"))), F.lit(2)) == 1).alias("unclosed_quote"))


def assemble_records(lines: DataFrame, block_lines: int = BLOCK_LINES, skip_unclosed: bool = False) -> DataFrame:
    """One row per CSV record: (file_name, record_no, first_line, record).

    ``record_no`` is 0 for the header (line 1) and counts data records from 1
    in file order. ``record`` is the record's lines joined by line breaks. A
    file with an unclosed quote is an error, or left out with ``skip_unclosed``.
    """
    base = lines.select(
        "file_name", "line_no", "line", F.floor(F.col("line_no") / F.lit(block_lines)).alias("block"),
        _odd_quotes(F.col("line")).alias("p"),
    )
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    # q: quote parity of the earlier lines of the same block.
    step1 = base.withColumn("q", F.pmod(F.sum("p").over(in_block) - F.col("p"), F.lit(2)).cast("int"))
    step2 = step1.withColumn("seen", F.count(F.lit(1)).over(in_block)).withColumn(
        "seen_even", F.sum(1 - F.col("q")).over(in_block)
    )

    blocks = step2.groupBy("file_name", "block").agg(
        F.pmod(F.sum("p"), F.lit(2)).alias("bp"), F.count(F.lit(1)).alias("bn"), F.sum("q").alias("b_odd"),
        F.max(F.when(F.col("p") == 1, F.col("line_no"))).alias("last_odd"),
    )
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file_name")
    # One row per block: the parity entering it decides which of its lines start records.
    blocks = blocks.withColumn("o1", F.pmod(F.coalesce(F.sum("bp").over(earlier), F.lit(0)), F.lit(2)).cast("int"))
    starts = F.col("bn") - F.when(F.col("o1") == 0, F.col("b_odd")).otherwise(F.col("bn") - F.col("b_odd"))
    blocks = blocks.withColumn("b_starts", starts).withColumns({
        "o2": F.coalesce(F.sum("b_starts").over(earlier), F.lit(0)),
        "unclosed": F.pmod(F.sum("bp").over(whole), F.lit(2)) == 1,
        "last_odd": F.max("last_odd").over(whole),
    })
    if skip_unclosed:
        blocks = blocks.where(~F.col("unclosed"))
    else:
        error = F.concat(F.lit("unclosed quote in "), F.col("file_name"), F.lit(", line "), F.col("last_odd").cast("string"))
        blocks = blocks.withColumn("o2", F.when(F.col("unclosed"), F.raise_error(error)).otherwise(F.col("o2")))

    j = step2.join(blocks.select("file_name", "block", "o1", "o2"), ["file_name", "block"])
    starts_so_far = F.when(F.col("o1") == 0, F.col("seen_even")).otherwise(F.col("seen") - F.col("seen_even"))
    return (
        j.select("file_name", (F.col("o2") + starts_so_far - 1).cast("long").alias("record_no"), "line_no", "line")
        .groupBy("file_name", "record_no")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
        .select(
            "file_name", "record_no", F.col("parts")[0]["line_no"].alias("first_line"),
            F.array_join(F.transform("parts", lambda x: x["line"]), "\n").alias("record"),
        )
    )


def field_count(record: Column) -> Column:
    """Number of fields of a CSV record: its commas outside quotes, plus one.

    A doubled quote ends one quoted run and starts the next, which leaves the commas outside as they are.
    """
    bare = F.regexp_replace(record, r'"[^"]*"', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


CSV_OPTIONS = """map('mode', 'PERMISSIVE', 'escape', '"', 'quote', '"')"""


def _fields(record: str, width: int) -> Column:
    """The first ``width`` fields of column ``record``, short records padded with NULL, as an array of one array.

    Exploding it keeps the optimizer from parsing the record again for every field.
    """
    schema = ", ".join(f"c{i} string" for i in range(width))
    fields = ", ".join(f"nullif(r.c{i}, '')" for i in range(width))
    return F.expr(f"transform(array(from_csv({record}, '{schema}', {CSV_OPTIONS})), r -> array({fields}))")


def parse_lines(lines: DataFrame, names: list[str], least_width: int = 0, skip_unclosed: bool = False) -> DataFrame:
    """Data records with their fields, and where each of ``names`` stands in their file's header.

    Adds ``fields`` (array of text, NULL for empty), ``pos`` (for each name its
    1-based place in the header, 0 when absent) and ``header_fields``. The
    headers are the first lines; the widest one, or ``least_width``, says how
    many fields are read. There is one header row per file; headers are
    broadcast if they are small in bytes, and else joined like any table.
    """
    first = lines.where("line_no = 1").select("file_name", F.col("line").alias("header"))
    width, size = first.agg(F.max(field_count(F.col("header"))), F.count("*") * (8 * len(names) + 200)).first()
    width = max(width or 1, least_width)
    wanted = F.split(F.lit("\n".join(names)), "\n")
    headers = first.select(
        "file_name", field_count(F.col("header")).alias("header_fields"),
        F.explode(_fields("header", width)).alias("names"),
    ).select("file_name", "header_fields", F.transform(wanted, lambda n: F.coalesce(F.array_position("names", n), F.lit(0))).alias("pos"))
    data = assemble_records(lines, skip_unclosed=skip_unclosed).where("record_no > 0")
    return data.join(F.broadcast(headers) if size <= SMALL_HEADERS else headers, "file_name", "left").select(
        "*", F.explode(_fields("record", width)).alias("fields"))


# The rules for single fields are written as SQL text: a layout has over a hundred columns,
# and one parsed expression for each is planned much faster than columns put together call by call.


def field_by_pos(i: int) -> str:
    """SQL for the field under the ``i``-th requested name of :func:`parse_lines` (NULL if absent)."""
    return f"get(fields, cast(pos[{i}] - 1 as int))"


def field_at(i: int) -> str:
    """SQL for the ``i``-th field (from 0) of a parsed record, NULL beyond its end."""
    return f"get(fields, {i})"


WHOLE_NUMBER = r"r'^\s*[+-]?\d+\s*$'"
NUMBER = r"r'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'"
ISO_DATE = r"r'^\d{4}-\d{2}-\d{2}$'"


def to_long(text: str) -> str:
    """SQL for integer text, accepting '857' and '857.0'; anything else NULL."""
    exact = f"case when {text} rlike {NUMBER} then try_cast({text} as decimal(38,10)) end"
    return (f"case when {text} rlike {WHOLE_NUMBER} then try_cast({text} as bigint) "
            f"when {exact} = floor({exact}) then try_cast({exact} as bigint) end")


def to_double(text: str) -> str:
    """SQL for a decimal number, with or without exponent; words such as NaN and Infinity and Java's suffixes are NULL."""
    return f"case when {text} rlike {NUMBER} then try_cast({text} as double) end"


def to_iso_date(text: str) -> str:
    return f"case when {text} rlike {ISO_DATE} then try_cast({text} as date) end"


def typed_columns(parsed: DataFrame, layout: list[tuple[str, str]], place: str) -> DataFrame:
    """Records of :func:`parse_lines` with a typed column for each of ``layout``.

    ``place`` is SQL for where the i-th column stands among the fields, from 0.
    Fields of one type are converted together: a layout has over a hundred
    columns, and planning a conversion for each takes longer than a day's file.
    """
    of_kind: dict[str, list[str]] = {}
    for i, (name, kind) in enumerate(layout):
        of_kind.setdefault(kind, []).append(str(i))
    field = f"get(fields, cast({place} as int))"
    arrays = ", ".join(
        f"transform(transform(array({', '.join(numbers)}), i -> {field}), text -> {typed('text', kind)}) as `{kind}`"
        for kind, numbers in of_kind.items())
    columns = [f"v.`{kind}`[{of_kind[kind].index(str(i))}] as `{name}`" for i, (name, kind) in enumerate(layout)]
    # Exploding keeps the optimizer from converting all fields again for every column.
    return parsed.selectExpr("file_name", "record_no", f"explode(array(struct({arrays}))) as v").selectExpr(
        "file_name", "record_no", *columns)


def typed(text: str, kind: str) -> str:
    """SQL for ``text``, itself SQL, as a value of ``kind``."""
    rules = {"long": to_long, "double": to_double, "date": to_iso_date}
    return rules[kind](text) if kind in rules else text
