"""The input matrix: what each dialect accepts, as files and as classified lines."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cobasket.operators.feed import classify_lines

ERR = "error"
# (file contents, csv dialect result, text dialect result)
MATRIX = [
    ("1,10\n", [(1, 10)], [(1, 10)]),
    ("1,10\r\n", [(1, 10)], [(1, 10)]),
    ("+1,-010\n", [(1, -10)], [(1, -10)]),
    ("", [], []),
    (" 1 , 10 \n", ERR, [(1, 10)]),
    ("1,\t10\n", ERR, [(1, 10)]),
    ("1,10\n\n", [(1, 10)], ERR),
    ('"1","10"\n', [(1, 10)], ERR),
    ("1,10,7\n", [(1, 10)], ERR),
    ("1,10,\n", [(1, 10)], ERR),
    ("order_id,product_id\n", ERR, ERR),
    ("1\n", ERR, ERR),
    ("1,\n", ERR, ERR),
    ("1,x\n", ERR, ERR),
    ("1,10.0\n", ERR, ERR),
    ("1,2147483648\n", ERR, ERR),
]


def _file(tmp_path, i, text):
    p = tmp_path / f"in-{i}.csv"
    p.write_bytes(text.encode("utf-8"))
    return str(p)


def _read(reader, spark, path):
    try:
        return sorted(tuple(r) for r in reader(spark, path).collect())
    except (Py4JJavaError, PySparkException):
        return ERR


def _classify(spark, text, dialect):
    lines = text.split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    rows = [("f", n + 1, line) for n, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    classified = classify_lines(df, dialect).collect()
    if any(r.outcome == "quarantine" for r in classified):
        return ERR
    return sorted((r.order_id, r.product_id) for r in classified if r.outcome == "valid")


@pytest.mark.parametrize("i", range(len(MATRIX)))
def test_line_classification_agrees_with_the_readers(spark, i):
    text, csv_expected, text_expected = MATRIX[i]
    assert _classify(spark, text, "csv") == csv_expected
    assert _classify(spark, text, "text") == text_expected
