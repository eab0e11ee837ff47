"""Landed delimited export files, as one row per physical line.

Exports land as text lines (``file_name``, ``line_no``, ``line``) before they
are parsed. Line 1 of each file is the header. Fields may be double-quoted,
with ``""`` for a quote, and a quoted field may hold a line break, so one
record can span several lines.

Records are rebuilt without ever gathering a whole file in one task: a line
starts a record when the number of quote characters before it in its file
is even. That parity is a prefix sum, computed in two levels: inside blocks
of ``block_lines`` lines (a window per block), and across blocks on a small
per-block table. Lines then group by their record's first line, so a file
holding a third of all lines still spreads over many tasks.

Files under ``listings/`` are comma-separated listing exports; files under
``campaign/`` are semicolon-separated campaign exports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Text between two quotes. A field with doubled quotes is several such pieces in a row.
_QUOTED = r'"[^"]*+"'


@dataclass(frozen=True)
class ExportFormat:
    """Layout of one kind of export file."""

    kind: str
    sep: str
    columns: tuple[tuple[str, str], ...]
    date_format: str = "yyyy-MM-dd"

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def header(self) -> str:
        return self.sep.join(self.names)

    @property
    def width(self) -> int:
        return len(self.columns)


# Listing export columns and their types, in file order.
LISTINGS = ExportFormat(
    "listings",
    ",",
    (
        ("id", "bigint"),
        ("name", "string"),
        ("host_id", "bigint"),
        ("host_name", "string"),
        ("neighbourhood_group", "string"),
        ("neighbourhood", "string"),
        ("latitude", "float"),
        ("longitude", "float"),
        ("room_type", "string"),
        ("price", "int"),
        ("minimum_nights", "int"),
        ("number_of_reviews", "int"),
        ("last_review", "string"),
        ("reviews_per_month", "float"),
        ("calculated_host_listings_count", "int"),
        ("availability_365", "int"),
    ),
)

# Campaign export columns and their types, in file order; dates are day-month-year.
CAMPAIGN = ExportFormat(
    "campaign",
    ";",
    (
        ("ID", "bigint"),
        ("Year_Birth", "int"),
        ("Education", "string"),
        ("Marital_Status", "string"),
        ("Income", "double"),
        ("Kidhome", "int"),
        ("Teenhome", "int"),
        ("Dt_Customer", "date"),
        ("Recency", "int"),
        ("MntWines", "int"),
        ("MntFruits", "int"),
        ("MntMeatProducts", "int"),
        ("MntFishProducts", "int"),
        ("MntSweetProducts", "int"),
        ("MntGoldProds", "int"),
        ("NumDealsPurchases", "int"),
        ("NumWebPurchases", "int"),
        ("NumCatalogPurchases", "int"),
        ("NumStorePurchases", "int"),
        ("NumWebVisitsMonth", "int"),
        ("Complain", "int"),
        ("Z_CostContact", "int"),
        ("Z_Revenue", "int"),
        ("Response", "int"),
    ),
    date_format="dd-MM-yyyy",
)

FORMATS = (LISTINGS, CAMPAIGN)


def kind_of(file_name: Column) -> Column:
    """The folder prefix of a landed file name (``listings`` or ``campaign``)."""
    return F.regexp_extract(file_name, r"^([^/]+)/", 1)


def _by_kind(file_name: Column, pick) -> Column:
    kind = kind_of(file_name)
    expr = None
    for fmt in FORMATS:
        branch = F.when(kind == fmt.kind, pick(fmt))
        expr = branch if expr is None else expr.when(kind == fmt.kind, pick(fmt))
    return expr


def assemble_records(lines: DataFrame, block_lines: int = 65536) -> DataFrame:
    """Rebuild records from physical lines.

    Input: ``file_name``, ``line_no``, ``line``. Output: one row per record
    (header and empty records included) with ``file_name``, ``line_no`` (the
    record's first line), ``record`` (all its lines joined by line breaks) and
    ``n_lines``.

    Records are whole at any length. An unclosed quote makes the rest of its
    file one record, which has the wrong field count and lands in quarantine.
    """
    quotes = F.length("line") - F.length(F.regexp_replace("line", '"', ""))
    keyed = F.col("file_name").isNotNull() & F.col("line_no").isNotNull()
    base = lines.where(keyed).select(
        "file_name",
        "line_no",
        "line",
        (quotes % 2).alias("odd"),
        F.floor((F.col("line_no") - 1) / F.lit(block_lines)).alias("block"),
    )
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    local = base.withColumn("lp", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2)
    # Per block, without a window: its parity, its last line and its last two
    # quote-unbalanced lines. The parity before the last line is q, so the last
    # line is the last record start when the block is entered with parity q;
    # otherwise it is the last unbalanced line before the last line. Only
    # these few values per block cross the shuffle.
    per_block = base.groupBy("file_name", "block").agg(
        F.sum("odd").alias("k"),
        F.max("line_no").alias("last"),
        F.max_by("odd", "line_no").alias("last_odd"),
        F.array_sort(F.collect_list(F.when(F.col("odd") == 1, F.col("line_no")))).alias("odds"),
    )
    q = (F.col("k") - F.col("last_odd")) % 2
    m = F.when(F.col("last_odd") == 1, F.element_at("odds", -2)).otherwise(F.element_at("odds", -1))
    m = F.when(F.size("odds") >= F.when(F.col("last_odd") == 1, 2).otherwise(1), m)
    blocks = per_block.select(
        "file_name",
        "block",
        (F.col("k") % 2).alias("bp"),
        F.when(q == 0, F.col("last")).otherwise(m).alias("ls0"),
        F.when(q == 1, F.col("last")).otherwise(m).alias("ls1"),
    )
    across = Window.partitionBy("file_name").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = blocks.withColumn("carry", F.coalesce(F.sum("bp").over(across), F.lit(0)) % 2)
    carried = carried.withColumn(
        "last_start", F.when(F.col("carry") == 0, F.col("ls0")).otherwise(F.col("ls1"))
    ).withColumn("prev_start", F.max("last_start").over(across))
    joined = local.join(
        carried.select("file_name", "block", "carry", "prev_start"), ["file_name", "block"]
    )
    starts = (F.col("lp") + F.col("carry")) % 2 == 0
    upto = in_block.rowsBetween(Window.unboundedPreceding, 0)
    tagged = joined.withColumn(
        "record_line",
        F.coalesce(F.max(F.when(starts, F.col("line_no"))).over(upto), F.col("prev_start")),
    )
    grouped = tagged.groupBy("file_name", "record_line").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("parts"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return grouped.select(
        "file_name",
        F.col("record_line").cast("int").alias("line_no"),
        F.array_join(F.col("parts")["line"], "\n").alias("record"),
        F.col("n_lines").cast("int").alias("n_lines"),
    )


def field_count(record: Column, sep: str) -> Column:
    """Number of fields: separators outside double quotes, plus one."""
    stripped = F.regexp_replace(record, _QUOTED, "")
    return F.size(F.split(stripped, "\\" + sep if sep in ".|^$*+?()[]{}\\" else sep, -1))


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``kind``, ``expected`` and ``fields`` and flag header and empty records."""
    kind = kind_of(F.col("file_name"))
    fields = _by_kind(F.col("file_name"), lambda fmt: field_count(F.col("record"), fmt.sep))
    expected = _by_kind(F.col("file_name"), lambda fmt: F.lit(fmt.width))
    return records.select(
        "*",
        kind.alias("kind"),
        expected.alias("expected"),
        fields.alias("fields"),
        (F.col("line_no") == 1).alias("is_header"),
        (F.col("record") == "").alias("is_empty"),
    )


def data_records(lines: DataFrame) -> DataFrame:
    """Classified non-header, non-empty records of known kinds."""
    classified = classify_records(assemble_records(lines))
    return classified.where(
        ~F.col("is_header") & ~F.col("is_empty") & F.col("expected").isNotNull()
    )


def malformed_records(lines: DataFrame) -> DataFrame:
    """Records whose field count differs from their file kind's expectation."""
    return malformed_of(data_records(lines))


def malformed_of(records: DataFrame) -> DataFrame:
    """The malformed ones among classified data records."""
    return records.where(F.col("fields") != F.col("expected")).select(
        "file_name", "line_no", "fields", "record"
    )


def file_validation(lines: DataFrame) -> DataFrame:
    """Per file: physical lines, records, well-formed and malformed records,
    and whether line 1 is exactly the expected header."""
    per_line = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(
            F.when(
                F.col("line_no") == 1,
                F.col("line") == _by_kind(F.col("file_name"), lambda fmt: F.lit(fmt.header)),
            )
        ).alias("header_ok"),
    )
    recs = classify_records(assemble_records(lines)).where(
        ~F.col("is_header") & ~F.col("is_empty")
    )
    per_record = recs.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("fields") == F.col("expected")).alias("good"),
    )
    return (
        per_line.join(per_record, "file_name", "left")
        .select(
            "file_name",
            kind_of(F.col("file_name")).alias("kind"),
            "lines",
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("good", F.lit(0)).cast("bigint").alias("good"),
            (F.coalesce("records", F.lit(0)) - F.coalesce("good", F.lit(0)))
            .cast("bigint")
            .alias("bad"),
            F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        )
    )


def _typed(value: Column, dtype: str, date_format: str) -> Column:
    if dtype == "string":
        return value
    if dtype == "date":
        return F.to_date(F.try_to_timestamp(value, F.lit(date_format)))
    return value.try_cast(dtype)


def parse_records(records: DataFrame, fmt: ExportFormat) -> DataFrame:
    """Typed rows from well-formed records of one kind, with file and line.

    Fields are split by Spark's CSV parser (quotes and doubled quotes
    understood, line breaks kept); empty fields become NULL, non-numbers in
    numeric columns become NULL, other text is kept as written.
    """
    text_schema = ", ".join(f"`c{i}` string" for i in range(fmt.width))
    parsed = records.select(
        "file_name",
        "line_no",
        F.from_csv(
            F.col("record"), text_schema, {"sep": fmt.sep, "escape": '"', "mode": "PERMISSIVE"}
        ).alias("f"),
    )
    cols = []
    for i, (name, dtype) in enumerate(fmt.columns):
        raw = F.nullif(F.col(f"f.c{i}"), F.lit(""))
        cols.append(_typed(raw, dtype, fmt.date_format).alias(name))
    return parsed.select("file_name", "line_no", *cols)


def good_records(lines: DataFrame, fmt: ExportFormat) -> DataFrame:
    """Well-formed data records of one kind."""
    return good_of(data_records(lines), fmt)


def good_of(records: DataFrame, fmt: ExportFormat) -> DataFrame:
    """The well-formed records of one kind among classified data records."""
    recs = records.where(F.col("kind") == fmt.kind)
    return recs.where(F.col("fields") == F.col("expected"))


def read_export(lines: DataFrame, fmt: ExportFormat) -> DataFrame:
    """Typed rows of every well-formed record of one kind of export file."""
    return parse_records(good_records(lines, fmt), fmt)


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer each export column's type from the data of well-formed records.

    Per kind and column: the narrowest of int, bigint, double, date
    (``yyyy-MM-dd`` or the kind's date format), boolean and string that
    holds every non-empty value, with the counts of non-empty and empty
    values. One aggregation over all fields, partial before the shuffle.
    """
    recs = data_records(lines).where(F.col("fields") == F.col("expected"))
    # Each record is parsed once, with the layout of its own kind, in its
    # own projection, so the cells below reuse the parsed fields.
    parsed = recs.select(
        "kind",
        *[
            F.when(
                F.col("kind") == fmt.kind,
                F.from_csv(
                    F.col("record"),
                    ", ".join(f"`c{i}` string" for i in range(fmt.width)),
                    {"sep": fmt.sep, "escape": '"'},
                ),
            ).alias(fmt.kind)
            for fmt in FORMATS
        ],
    )
    cells = None
    for fmt in FORMATS:
        row_cells = F.array(
            *[
                F.struct(F.lit(i + 1).alias("position"), F.col(fmt.kind)[f"c{i}"].alias("v"))
                for i in range(fmt.width)
            ]
        )
        kind = F.col("kind") == fmt.kind
        cells = F.when(kind, row_cells) if cells is None else cells.when(kind, row_cells)
    cells = parsed.select("kind", F.explode(cells).alias("cell")).select("kind", "cell.*")
    v = F.nullif(F.col("v"), F.lit(""))
    is_int = v.rlike(r"^[+-]?\d+$")
    stats = cells.groupBy("kind", "position").agg(
        F.count(v).alias("values"),
        F.count_if(v.isNull()).alias("empty"),
        F.count_if(v.isNotNull() & ~(is_int & v.try_cast("int").isNotNull())).alias("not_int"),
        F.count_if(v.isNotNull() & ~(is_int & v.try_cast("bigint").isNotNull())).alias("not_long"),
        F.count_if(v.isNotNull() & v.try_cast("double").isNull()).alias("not_double"),
        F.count_if(
            v.isNotNull()
            & ~(
                v.rlike(r"^\d{1,4}-\d{1,2}-\d{1,4}$")
                & (
                    F.try_to_timestamp(v, F.lit("yyyy-MM-dd")).isNotNull()
                    | F.try_to_timestamp(v, F.lit("dd-MM-yyyy")).isNotNull()
                )
            )
        ).alias("not_date"),
        F.count_if(v.isNotNull() & ~F.lower(v).isin("true", "false")).alias("not_bool"),
    )
    inferred = (
        F.when(F.col("values") == 0, "string")
        .when(F.col("not_int") == 0, "int")
        .when(F.col("not_long") == 0, "bigint")
        .when(F.col("not_double") == 0, "double")
        .when(F.col("not_date") == 0, "date")
        .when(F.col("not_bool") == 0, "boolean")
        .otherwise("string")
    )
    name = None
    for fmt in FORMATS:
        for i, n in enumerate(fmt.names):
            cond = (F.col("kind") == fmt.kind) & (F.col("position") == i + 1)
            name = F.when(cond, n) if name is None else name.when(cond, n)
    return stats.select(
        "kind",
        F.col("position").cast("int").alias("position"),
        name.alias("column_name"),
        inferred.alias("data_type"),
        "values",
        "empty",
    )
