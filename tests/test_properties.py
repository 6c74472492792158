"""Property tests: encoding then parsing returns the values, for arbitrary rows."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from saleslane.functions.codec import encode_messages, parse_messages
from saleslane.schema import SALE_COLUMNS, SALE_SCHEMA

# Made-up text for the test: quotes, backslashes, control and non-Latin characters included.
text = st.one_of(st.none(), st.text(max_size=12))
price = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
quantity = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
base = datetime(1990, 1, 1, tzinfo=timezone.utc)
moment = st.one_of(st.none(), st.integers(min_value=0, max_value=80 * 365 * 86400 * 10**6).map(lambda us: base + timedelta(microseconds=us)))
row = st.tuples(text, text, text, text, price, quantity, text, text, text, moment, text)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(rows=st.lists(row, min_size=1, max_size=25))
def test_parse_undoes_encode(spark, rows):
    df = spark.createDataFrame(rows, SALE_SCHEMA)
    back = parse_messages(encode_messages(df)).select(*SALE_COLUMNS)
    assert back.count() == len(rows)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
