"""Profiling edge cases, survey-line parsing rules, CSV round trip and sampling."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from incomelens.operators import profile, sampling
from incomelens.plans import census, jobs


def test_describe_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(5,)], "x int")
    r = profile.describe_numeric(one, ["x"]).first()
    assert r["n"] == 1 and r["mean"] == 5.0 and r["stddev"] is None
    empty = one.where("x > 10")
    r = profile.describe_numeric(empty, ["x"]).first()
    assert r["n"] == 0 and r["mean"] is None and r["min"] is None


def test_csv_export_round_trip(spark, small_dir, scratch):
    back = jobs.export_census_csv(spark, small_dir, output=f"{scratch}/csv")
    rows = census.clean_current_records(spark, small_dir).select(*back.columns)
    assert back.count() == rows.count()
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    assert back.where(F.col("workclass").isNull()).count() == rows.where(F.col("workclass").isNull()).count()


def test_key_hash_sample_is_reproducible_and_near_the_fraction(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "record_id")
    a = sampling.bernoulli_by_key(df, 0.1, 42, "record_id")
    b = sampling.bernoulli_by_key(df.repartition(7), 0.1, 42, "record_id")
    n = a.count()
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    assert abs(n - 2000) <= 4 * (0.09 * 20000) ** 0.5


def test_approx_quantiles_rank_error(spark):
    df = spark.range(0, 10001).select(F.col("id").cast("int").alias("v"))
    got = {r["q"]: r["value"] for r in sampling.approx_quantiles(df, ["v"], [0.01, 0.5, 0.99]).collect()}
    for q, v in got.items():
        assert abs(v - q * 10000) <= 0.001 * 10001 + 1


@pytest.mark.parametrize("n", [50, 3000])
def test_approx_distinct_within_tolerance(spark, n):
    df = spark.range(0, n).select((F.col("id") % n).alias("v"))
    got = sampling.approx_distinct(df).first()["n_distinct"]
    if n < 100:
        assert got == n
    else:
        assert abs(got - n) <= 0.05 * n


def test_csv_scan_infers_types_and_pads_short_rows(spark, scratch):
    from pyspark.sql import types as T

    from incomelens.sources.csv_files import scan_csv_inferred

    # Invented survey file for the test: an empty field, a short row, and '?' in a numeric column.
    plain = f"{scratch}/plain.csv"
    with open(plain, "w") as fh:
        fh.write("age,sex,fnlwgt\n38,Male,120000\n41,,90000\n29,Female\n")
    df = scan_csv_inferred(spark, plain)
    assert dict(df.dtypes) == {"age": "int", "sex": "string", "fnlwgt": "int"}
    rows = sorted(df.collect(), key=lambda r: r["age"])
    assert rows[0]["fnlwgt"] is None and rows[2]["sex"] is None
    unknown = f"{scratch}/unknown.csv"
    with open(unknown, "w") as fh:
        fh.write("age,sex\n38,Male\n?,Female\n")
    assert dict(scan_csv_inferred(spark, unknown).dtypes)["age"] == "string"
    schema = T.StructType(
        [
            T.StructField("age", T.IntegerType()),
            T.StructField("sex", T.StringType()),
            T.StructField("fnlwgt", T.IntegerType()),
        ]
    )
    typed = scan_csv_inferred(spark, plain, schema=schema)
    assert typed.count() == 3 and dict(typed.dtypes)["age"] == "int"


def test_csv_files_with_many_headers_are_scanned_at_once(spark, scratch):
    import contextlib
    import io
    import itertools
    import os

    from incomelens.sources.csv_files import scan_mixed_headers

    # Invented survey files for the test, each with its columns in another order.
    people = {"age": "38", "sex": "Male", "note": '"a, ""b"" \\"', "hours": "40"}
    orders = list(itertools.permutations(people))
    for i, order in enumerate(orders):
        os.makedirs(f"{scratch}/files/file_id={i}")
        with open(f"{scratch}/files/file_id={i}/survey.csv", "w") as fh:
            names = ["\ufeff " + order[0].upper(), *order[1:]]
            fh.write(",".join(names) + "\n\n" + ",".join(people[c] for c in order) + "\n" + people[order[0]] + "\n")
    os.makedirs(f"{scratch}/files/file_id=99")
    with open(f"{scratch}/files/file_id=99/survey.csv", "w") as fh:
        fh.write("age,province,\n 7.5,North,x,too many\n")
    df = scan_mixed_headers(spark, f"{scratch}/files")
    assert dict(df.dtypes) == {
        "age": "double", "sex": "string", "note": "string", "hours": "int", "province": "string", "_c2": "string", "file_id": "int"
    }
    rows = {(r["file_id"], r["age"], r["sex"], r["hours"], r["province"], r["_c2"]) for r in df.collect()}
    whole = {(i, 38.0, "Male", 40, None, None) for i in range(len(orders))}
    short = {
        (i, 38.0 if o[0] == "age" else None, "Male" if o[0] == "sex" else None, 40 if o[0] == "hours" else None, None, None)
        for i, o in enumerate(orders)
    }
    assert rows == whole | short | {(99, 7.5, None, None, "North", "x")}
    assert df.count() == 2 * len(orders) + 1
    assert len({r["note"] for r in df.where("note is not null").collect()}) == 1
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain()
    assert plan.getvalue().count("FileScan") == 1
