"""Delimited text read back from files that the tests write."""

from __future__ import annotations

from tabflow.sources.csv import read_delimited


def test_semicolon_file_with_inferred_and_given_types(spark, tmp_path):
    path = tmp_path / "contacts.csv"
    path.write_text('ID;Income;Education\n1;58138.5;"PhD; part-time"\n2;;Master, second\n', encoding="utf-8")
    expected = [(1, 58138.5, "PhD; part-time"), (2, None, "Master, second")]
    inferred = read_delimited(spark, str(path), ";")
    assert inferred.dtypes == [("ID", "int"), ("Income", "double"), ("Education", "string")]
    assert sorted(map(tuple, inferred.collect())) == expected
    given = read_delimited(spark, str(path), ";", schema="ID long, Income double, Education string")
    assert given.dtypes[0] == ("ID", "bigint")
    assert sorted(map(tuple, given.collect())) == expected
