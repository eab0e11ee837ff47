"""Export-file parsing: record assembly, validation and streaming ingest."""

from __future__ import annotations

import csv
import io
import os
from collections import defaultdict

from pyspark.sql import functions as F

from tabflow.plans import exports
from tabflow.sources import export_files as ex
from tabflow.sources.tables import read_table
from tabflow.streaming.export_ingest import ingest_exports

# Made-up landed lines: a quoted line break, doubled quotes, a short record,
# a long record, an empty line and a trailing empty line.
HEADER = ex.LISTINGS.header
ROWS = [
    HEADER,
    '1,"Loft, ""bright""",7,Ann,North,N-1,40.1,-73.9,Private room,100,2,3,2019-01-01,0.5,1,200',
    '2,"two',
    'lines",8,Bo,South,S-1,40.2,-73.8,Shared room,n/a,1,0,,,1,100',
    "3,short,9,Cy,East",
    "",
    "4,long,9,Cy,East,E-1,40.3,-73.7,Hotel room,90,1,1,2018-02-02,0.1,1,5,extra",
    "5,ok,10,Di,West,W-1,40.4,-73.6,Private room,80,3,4,2017-03-03,0.2,2,6",
    "",
]


def _lines(spark, block_lines=None):
    data = [("listings/a.csv", i + 1, line) for i, line in enumerate(ROWS)]
    return spark.createDataFrame(data, "file_name string, line_no int, line string")


def _brute_force(rows, sep):
    text = "\n".join(rows)
    out = {}
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=sep)
    start = 1
    for rec in reader:
        if reader.line_num > 1 and rec:
            out[start] = len(rec)
        start = reader.line_num + 1
    return out


def test_records_match_python_csv(spark):
    recs = ex.data_records(_lines(spark))
    got = {r.line_no: r.fields for r in recs.collect()}
    assert got == _brute_force(ROWS, ",")
    tiny_blocks = ex.classify_records(ex.assemble_records(_lines(spark), block_lines=2))
    same = {r.line_no: r.fields for r in tiny_blocks.where(~F.col("is_header") & ~F.col("is_empty")).collect()}
    assert same == got


def test_validation_and_quarantine(spark):
    lines = _lines(spark)
    v = ex.file_validation(lines).first()
    assert (v.lines, v.records, v.good, v.bad, v.header_ok) == (9, 5, 3, 2, True)
    bad = {(r.line_no, r.fields) for r in ex.malformed_records(lines).collect()}
    assert bad == {(5, 5), (7, 17)}


def test_typed_rows(spark):
    rows = {r.line_no: r for r in ex.read_export(_lines(spark), ex.LISTINGS).collect()}
    assert sorted(rows) == [2, 3, 8]
    assert rows[2].name == 'Loft, "bright"' and rows[2].price == 100
    assert rows[3].name == "two\nlines" and rows[3].price is None and rows[3].last_review is None
    assert rows[8].id == 5 and rows[8].availability_365 == 6


def test_landed_files_agree_with_brute_force(spark, sf001):
    lines = read_table(spark, sf001, "export_lines")
    by_file = defaultdict(list)
    for r in lines.collect():
        by_file[r.file_name].append((r.line_no, r.line))
    expected_bad = 0
    for name, rows in by_file.items():
        sep = "," if name.startswith("listings/") else ";"
        width = 16 if sep == "," else 24
        texts = [t for _, t in sorted(rows)]
        expected_bad += sum(1 for n in _brute_force(texts, sep).values() if n != width)
    assert exports.export_malformed_records(spark, sf001).count() == expected_bad


def test_stream_ingest_equals_batch_read_across_restarts(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "export_lines").where(
        F.col("file_name").startswith("listings/")
    )
    by_file = defaultdict(list)
    for r in lines.collect():
        by_file[r.file_name].append((r.line_no, r.line))
    landing = tmp_path / "landing" / "landing"
    names = sorted(by_file)
    out = tmp_path / "out"
    for batch in (names[: len(names) // 2], names[len(names) // 2 :]):
        for name in batch:
            path = landing / name
            os.makedirs(path.parent, exist_ok=True)
            path.write_text("\n".join(t for _, t in sorted(by_file[name])))
        ingest_exports(spark, str(landing), str(out / "t"), str(out / "q"), str(out / "c"))
    ingest_exports(spark, str(landing), str(out / "t"), str(out / "q"), str(out / "c"))
    streamed = spark.read.parquet(str(out / "t"))
    batch = ex.read_export(lines, ex.LISTINGS)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_unclosed_quote_is_quarantined_whole(spark):
    # Made-up file whose second line opens a quote that never closes.
    rows = [HEADER, '1,"never closed,7,Ann'] + [f"{i},x,9,Cy,East" for i in range(3, 40)]
    data = [("listings/b.csv", i + 1, line) for i, line in enumerate(rows)]
    lines = spark.createDataFrame(data, "file_name string, line_no int, line string")
    bad = ex.malformed_records(lines).collect()
    assert [r.line_no for r in bad] == [2] and bad[0].record == "\n".join(rows[1:])


def test_long_and_quote_heavy_records_stay_whole(spark):
    # Made-up titles: one of 10,002 lines, one of 200,000 doubled quotes.
    tail = ",7,Ann,East,Old Town,1.0,2.0,Private room,50,1,0,,,1,10"
    title = ['1,"first', *["more"] * 10000, 'last"' + tail, '2,"' + '""' * 200000 + '"' + tail]
    data = [("listings/c.csv", i + 1, line) for i, line in enumerate([HEADER, *title])]
    lines = spark.createDataFrame(data, "file_name string, line_no int, line string")
    records = {r.line_no: r for r in ex.data_records(lines).collect()}
    assert {n: r.fields for n, r in records.items()} == {2: 16, 10004: 16}
    assert records[2].n_lines == 10002 and ex.malformed_records(lines).count() == 0


def _python_records(lines):
    """Record starts and texts by the quote-parity rule, in plain Python."""
    out, parity, start, buf = {}, 0, None, []
    for no, line in lines:
        if parity == 0:
            if buf:
                out[start] = "\n".join(buf)
            start, buf = no, [line]
        else:
            buf.append(line)
        parity = (parity + line.count('"')) % 2
    if buf:
        out[start] = "\n".join(buf)
    return out


def test_assembly_matches_python_for_any_block_size(spark):
    import random

    rng = random.Random(11)
    data, expected = [], {}
    for f in range(6):
        # Made-up lines with random quote counts, blank lines and quoted breaks.
        lines = [(i + 1, "".join(rng.choice(['"', "a", ",", " ", '""']) for _ in range(rng.randint(0, 6))))
                 for i in range(rng.randint(1, 40))]
        name = f"listings/f{f}.csv"
        data += [(name, no, text) for no, text in lines]
        expected.update({(name, s): t for s, t in _python_records(lines).items()})
    df = spark.createDataFrame(data, "file_name string, line_no int, line string")
    for block in (1, 2, 3, 7):
        got = {(r.file_name, r.line_no): r.record for r in ex.assemble_records(df, block_lines=block).collect()}
        assert got == expected, block
