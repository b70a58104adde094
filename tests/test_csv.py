"""CSV files and dictionaries keep every row and every character; the texts are made up."""

from __future__ import annotations

import bz2

import pytest
from tarmac.sources.dictionaries import read_dictionary, write_dictionary

COLUMNS = [("Id", "bigint"), ("Name", "string"), ("Delay", "double"), ("Hour", "int")]


@pytest.mark.parametrize("labels", [["A", "A ", " a", 'b"c', "d,e"]])
def test_dictionary_labels_come_back_unchanged(spark, tmp_path, labels):
    codes = spark.createDataFrame(list(zip(labels, range(len(labels)))), "label string, index int")
    write_dictionary(codes, str(tmp_path / "codes"))
    back = read_dictionary(spark, str(tmp_path / "codes"), "Name").orderBy("NameIndex").collect()
    assert [r["Name"] for r in back] == labels
