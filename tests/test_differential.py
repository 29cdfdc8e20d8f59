"""Keep-first rows and basket means against pandas on generated tables."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.operators import warehouse

ROWS = st.lists(
    st.tuples(st.sampled_from(["f1", "f2", "f10"]), st.integers(1, 40),
              st.sampled_from(["K1", "K2", "k1", " K1", "K3"]),
              st.one_of(st.none(), st.integers(-3, 9))),
    min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_first_by_file_order_matches_pandas(spark, rows):
    df = spark.createDataFrame(rows, "src_file string, src_line long, key string, value int")
    got = {r.key: r.value for r in warehouse.first_by_order(df, "key", ["src_file", "src_line"], ["value"]).collect()}
    pdf = pd.DataFrame(rows, columns=["src_file", "src_line", "key", "value"]).sort_values(["src_file", "src_line"])
    want = {k: (None if pd.isna(v) else int(v)) for k, v in pdf.drop_duplicates("key")[["key", "value"]].values}
    assert got == want
