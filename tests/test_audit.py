"""Consumer-side reading of published records."""

from __future__ import annotations

from linetally.plans.wordcount import audit_output, final_counts


def records(spark, texts):
    return spark.createDataFrame([(t.encode(), t.encode()) for t in texts], "key binary, value binary")


def test_audit_finds_duplicates_and_gaps(spark):
    # A made-up output where (a,2) arrived twice and (b,2) never arrived.
    out = records(spark, ["(a,1)", "(a,2)", "(a,2)", "(a,3)", "(b,1)", "(b,3)", "(a,,1)", "(,1)"])
    got = {r["word"]: (r["records"], r["max_cnt"], r["duplicates"], r["missing"]) for r in audit_output(out).collect()}
    assert got == {"a": (4, 3, 1, 0), "b": (2, 3, 0, 1), "a,": (1, 1, 0, 0), "": (1, 1, 0, 0)}


def test_final_counts_take_the_largest_count_in_any_order(spark):
    out = records(spark, ["(a,2)", "(a,1)", "(a,,1)", "(a,,2)", "(,1)"])
    got = {r["word"]: r["cnt"] for r in final_counts(out).collect()}
    assert got == {"a": 2, "a,": 2, "": 1}


def test_an_existing_output_is_audited_as_it_is(spark, smallest, tmp_path):
    from linetally.plans.wordcount import output_audit

    # Made-up output in which one record arrived twice and one never did.
    rows = [(x.encode(), x.encode()) for x in ("(a,1)", "(a,1)", "(a,3)")]
    spark.createDataFrame(rows, "key binary, value binary").write.parquet(str(tmp_path / "out"))
    audited = output_audit(spark, smallest, str(tmp_path / "out")).collect()
    assert [tuple(r) for r in audited] == [("a", 3, 3, 1, 1)]
