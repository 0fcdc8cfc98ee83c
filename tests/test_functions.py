"""Column functions checked against plain Python on many inputs."""

from fractions import Fraction
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chanlake.functions.numbers import mean_half_away, percent_python_round1
from chanlake.functions.paths import channel_from_path, message_id_from_path
from chanlake.functions.text import like_pattern, matches_query, terms


def test_share_rounding_matches_python_round(spark):
    pairs = spark.range(1, 301).select(F.col("id").alias("n")).crossJoin(
        spark.range(0, 301).select(F.col("id").alias("k"))).where("k <= n")
    got = pairs.select("k", "n", percent_python_round1(F.col("k"), F.col("n")).alias("p")).collect()
    bad = [(r.k, r.n, r.p) for r in got if r.p != round(100 * r.k / r.n, 1)]
    assert not bad, bad[:10]
    assert len(got) > 45000


def test_known_share_ties():
    assert round(100 * 1 / 16, 1) == 6.2 and round(100 * 1 / 2000, 1) == 0.1


def _half_away(total, count):
    q = Fraction(total, count) * 100
    units = int(q) + (1 if q - int(q) >= Fraction(1, 2) else 0)
    return units / 100


def test_mean_rounds_exactly_half_away_from_zero(spark):
    cases = [(50, 10001), (1, 200), (3, 200), (5, 1000), (100, 3), (0, 7), (2 ** 31 - 1, 3), (9999999, 2)]
    df = spark.createDataFrame(cases, "s long, n long")
    got = [float(r.m) for r in df.select(mean_half_away(F.col("s"), F.col("n")).alias("m")).collect()]
    assert got == [_half_away(s, n) for s, n in cases]
    assert got[0] == 0.0


def _py_id(path):
    try:
        return int(Path(path).stem)
    except ValueError:
        return None


def _py_channel(path):
    parts = Path(path).parts
    try:
        i = parts.index("images")
        return parts[i + 1]
    except (ValueError, IndexError):
        return None


PATHS = ["data/raw/images/CheMed123/1.jpg", "data/raw/images/Pharmacenter/0_002.jpg",
         "data/raw/images/herbhq919/logo_0_1.png", "data/raw/images/77.jpg", "images/7.jpg",
         "data/raw/images/a b/-5.jpg", "data/raw/images/x/+12.webp", "data/raw/images/x/1__2.jpg",
         "data/raw/images/x/_1.jpg", "data/raw/images/x/1_.jpg", "data/raw/images/x/12.tar.jpg",
         "data/raw/images//x/./3.jpeg", "no/such/dir/4.jpg", "data/raw/images/", "data/raw/images/x/.hidden",
         "data/raw/images/x/007.png", "data/raw/images/x/99999999999999999999.jpg", "images/images/5.jpg"]


def test_path_parsing_matches_pathlib_and_int(spark):
    df = spark.createDataFrame([(p,) for p in PATHS], "p string")
    got = df.select("p", message_id_from_path(F.col("p")).alias("id"), channel_from_path(F.col("p")).alias("ch"))
    for r in got.collect():
        expected_id = _py_id(r.p)
        if expected_id is not None and not -2 ** 63 <= expected_id < 2 ** 63:
            expected_id = None
        assert r.id == expected_id, r.p
        assert r.ch == _py_channel(r.p), r.p


def test_terms_split_on_non_ascii_letters_digits_and_underscores(spark):
    df = spark.createDataFrame([("Café item_code B12 VITAMINS ab abc\tdef",)], "t string")
    assert df.select(terms(F.col("t"))).first()[0] == ["caf", "item", "code", "vitamins", "abc", "def"]


@pytest.mark.parametrize("query,text,hit", [
    ("para_etamol", "Paracetamol", True), ("50%", "50 % off", True), ("50%off", "50% OFF", True),
    (r"50\%", "50% off", True), (r"50\%", "500 off", False), (r"a\_b", "a_b", True), (r"a\_b", "axb", False),
    (r"\q", "q", True), ("50\\", "now 50%", True), ("50\\", "50 off", False),
    (r"a\\", "a\\b", True), ("line", "first\nline", True)])
def test_search_pattern(spark, query, text, hit):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(matches_query(F.col("t"), query)).first()[0] is hit


def test_search_pattern_validation():
    with pytest.raises(ValueError):
        like_pattern("a")
