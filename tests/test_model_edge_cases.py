"""Models and cells at the edge of what the data can say; all rows are made up here."""

from __future__ import annotations

import numpy as np
import pandas as pd

from phenoscope.functions.columns import parse_number


def test_only_decimal_notation_is_a_number(spark):
    cells = [" 1", "1.0", "-2.5e3", ".5", "3.", "1d", "1f", "0x1p3", "NaN", "Infinity", "-", "", None, "1e999"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, cell string")
    got = [r[0] for r in df.orderBy("i").select(parse_number("cell")).collect()]
    assert got == [1.0, 1.0, -2500.0, 0.5, 3.0, *[None] * 9]
