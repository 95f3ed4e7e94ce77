from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barrelhouse.operators import relational
from barrelhouse.schemas import schema_from_pairs


def test_conform_rounds_narrows_and_checks_widths(spark):
    df = spark.createDataFrame([(Decimal("2.50"), 5, "abcd")], "v decimal(18,2), n bigint, s string")
    target = schema_from_pairs([("v", "int"), ("n", "int"), ("s", "string")])
    row = relational.conform_to_schema(df, target, {"s": 4}).collect()[0]
    assert (row.v, row.n, row.s) == (3, 5, "abcd")
    with pytest.raises(Exception, match="s"):
        relational.conform_to_schema(df, target, {"s": 3}).collect()
    big = spark.createDataFrame([(2**40,)], "n bigint")
    with pytest.raises(Exception, match="int"):
        relational.conform_to_schema(big, schema_from_pairs([("n", "int")])).collect()


def test_top_k_and_group_sum(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5), (None, 4)], "k string, v int")
    sums = {r.k: r.total for r in relational.group_sum(df, ["k"], "v", "total").collect()}
    assert sums == {"a": 3, "b": 5, None: 4}
    top = relational.top_k(relational.group_sum(df, ["k"], "v", "total"), 2,
                           [F.desc("total"), F.asc_nulls_first("k")]).collect()
    assert [r.k for r in top] == ["b", None]
    assert relational.filter_equals(df, k="a").count() == 2
    counts = {r.table_name: r.row_count for r in relational.count_rows({"t": df}).collect()}
    assert counts == {"t": 4}


def test_sequential_ids_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from barrelhouse.operators.keys import add_sequential_id

    cases = []

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.sampled_from(["a", "b", None])),
                    min_size=0, max_size=40),
           st.integers(1, 5))
    def collect(rows, parts):
        cases.append((rows, parts))

    collect()
    for rows, parts in cases:
        df = spark.createDataFrame(rows, "x int, s string").repartition(parts)
        out = add_sequential_id(df, [F.col("x").asc_nulls_first(), F.col("s").asc_nulls_first()],
                                num_partitions=parts).collect()
        assert sorted(r.id for r in out) == list(range(len(rows)))

        def key(r):
            return ((r.x is not None, r.x or 0), (r.s is not None, r.s or ""))

        ordered = [key(r) for r in sorted(out, key=lambda r: r.id)]
        assert ordered == sorted(ordered)
