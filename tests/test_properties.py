"""Property tests: rules never raise, and agree with plain-Python statements of them."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions import dates, numbers, text

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def spark_values(spark, rule, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", rule(F.col("v")).alias("out")).orderBy("i").collect()]


# -- plain-Python statements of the rules -------------------------------------------------

def py_null_junk(v):
    if v is None:
        return None
    s = v.strip()
    if "N/A" in s or "NULL" in s:
        return None
    if re.fullmatch(r"[A-Z0-9]{4,}", s) and re.search("[A-Z]", s) and re.search("[0-9]", s):
        return None
    return s


def py_weight(v):
    if v is None:
        return None
    m = re.fullmatch(r"([0-9]+)x([0-9]+)(kg|g)", v)
    if m:
        kg = float(m.group(1)) * float(m.group(2))
        return round(kg if m.group(3) == "kg" else kg / 1000, 2)
    m = re.fullmatch(r"\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*(kg|g|ml|oz)", v)
    if not m:
        return None
    x = float(m.group(1))
    return round({"kg": x, "g": x / 1000, "ml": x / 1000, "oz": x / 35.274}[m.group(2)], 2)


_PY_FORMS = (
    "%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y/%m/%d", "%m/%d/%Y", "%d/%m/%Y",
    "%Y %B %d", "%Y %b %d", "%B %Y %d", "%b %Y %d", "%d %B %Y", "%d %b %Y", "%B %d, %Y", "%b %d, %Y",
)
_SHAPE = re.compile(r"[0-9A-Za-z ,:/T-]*")


def py_date(v):
    if v is None or not _SHAPE.fullmatch(v):
        return None
    for fmt in _PY_FORMS:
        try:
            parsed = dt.datetime.strptime(v, fmt)
        except ValueError:
            continue
        # strptime accepts short years and zero-padded parts beyond two digits; the
        # forms take four-digit years and one- or two-digit numbers
        year_ok = re.search(r"(^|[^0-9])[0-9]{4}([^0-9]|$)", v)
        numbers_ok = all(len(n) <= 2 or len(n) == 4 for n in re.findall(r"[0-9]+", v))
        if year_ok and numbers_ok and parsed.year == int(re.search(r"[0-9]{4}", v).group()):
            return parsed
    return None


# -- generators ---------------------------------------------------------------------------

weights = st.one_of(
    st.builds(lambda a, b, u: f"{a}x{b}{u}", st.integers(0, 99), st.integers(0, 999), st.sampled_from(["g", "kg", "ml", "KG"])),
    st.builds(
        lambda n, sp, u: f"{n}{sp}{u}",
        st.one_of(st.integers(0, 99999).map(str), st.floats(0, 9999, allow_nan=False).map(lambda f: f"{f:.3f}")),
        st.sampled_from(["", " ", "  "]),
        st.sampled_from(["kg", "g", "ml", "oz", "lb", "mg", "KG", "g ."]),
    ),
    st.text(max_size=8),
)

months = ["January", "Feb", "march", "APR", "May", "June", "Sept", "October", "Dec"]
date_texts = st.one_of(
    st.builds(lambda y, m, d, sep: f"{y}{sep}{m}{sep}{d}", st.integers(1990, 2030), st.integers(0, 13),
              st.integers(0, 32), st.sampled_from(["-", "/"])),
    st.builds(lambda m, d, y: f"{m:02d}/{d:02d}/{y}", st.integers(1, 13), st.integers(1, 31), st.integers(1990, 2030)),
    st.builds(lambda y, mo, d: f"{y} {mo} {d}", st.integers(1990, 2030), st.sampled_from(months), st.integers(1, 31)),
    st.builds(lambda d, mo, y: f"{d} {mo} {y}", st.integers(1, 31), st.sampled_from(months), st.integers(1990, 2030)),
    st.builds(lambda mo, d, y: f"{mo} {d}, {y}", st.sampled_from(months), st.integers(1, 31), st.integers(1990, 2030)),
    st.builds(lambda y, m, d, h, mi, s: f"{y}-{m}-{d} {h}:{mi}:{s}", st.integers(1990, 2030), st.integers(1, 12),
              st.integers(1, 28), st.integers(0, 25), st.integers(0, 60), st.integers(0, 60)),
    st.text(max_size=12),
)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=12), st.sampled_from(["N/A", " AB12 ", "\tok\n", "ANNULLED"])), min_size=1, max_size=30))
def test_null_junk_agrees_with_python(spark, values):
    assert spark_values(spark, text.null_junk, values) == [py_null_junk(v) for v in values]


@SETTINGS
@given(st.lists(weights, min_size=1, max_size=30))
def test_weight_agrees_with_python(spark, values):
    assert spark_values(spark, numbers.weight_to_kg, values) == [py_weight(v) for v in values]


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=30))
def test_mixed_dates_agree_with_python(spark, values):
    assert spark_values(spark, dates.parse_mixed_dates, values) == [py_date(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=16)), min_size=1, max_size=20))
def test_no_text_makes_a_rule_raise(spark, values):
    rules = [
        text.null_junk, text.normalize_phone, text.normalize_address, text.normalize_card_number,
        text.strip_noise, text.extract_integer, text.valid_uuid, text.digits_only,
        numbers.parse_price, numbers.weight_to_kg, dates.parse_mixed_dates,
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    df.select(*[r(F.col("v")).alias(f"r{i}") for i, r in enumerate(rules)]).collect()
    df.select(dates.assemble_timestamp("v", "v", "v", "v")).collect()
