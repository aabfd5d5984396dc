"""Whole jobs: sinks, quarantine, and restart after a stop."""

from __future__ import annotations

import glob
import os

import pytest
from iterspark.sources import points as P
from iterspark.sources.tables import table


def _text(path):
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_centroid_lines_read_back_to_the_same_numbers(spark, scratch):
    numbers = [0.1 + 0.2, 1e-300, -1.5e22, 0.0, 3.0, 2 / 3, 5e-324]
    lines = spark.createDataFrame([("s", 0, P.centroid_line(numbers))], "set_name string, line_no long, line string")
    assert P.centroid_vectors(lines, len(numbers)).first()["c"] == numbers
    assert lines.first()["line"].endswith(" ") and "e" not in lines.first()["line"]
