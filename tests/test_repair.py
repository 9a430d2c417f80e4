"""Publishing the records that an output lost."""

from linetally.plans.continuation import missing_ranges, output_repair, published_counts
from linetally.plans.wordcount import audit_output


def test_repaired_output_is_complete(spark, smallest, odd, tmp_path):
    for number, folder in enumerate((smallest, odd)):
        lost = output_repair(spark, folder, str(tmp_path / str(number)))
        damaged = spark.read.parquet(f"{folder}/output_records.parquet").select("key", "value")
        assert lost.count() > 0 and lost.distinct().count() == lost.count()
        whole = damaged.union(lost)
        assert missing_ranges(whole).isEmpty()
        assert audit_output(published_counts(whole).where("cnt is not null")).where("missing > 0").isEmpty()


def test_ranges_across_chunks(spark):
    # Made-up output with records lost within and between chunks of ten counts.
    texts = ["(a,3)", "(a,3)", "(a,5)", "(a,41)", "(,1)", "(b,10)", "(b,9)", "(x,0)", "x", None, "(c,,2)"]
    rows = [(None if text is None else text.encode(),) for text in texts]
    found = missing_ranges(spark.createDataFrame(rows, "value binary"), chunk=10).collect()
    assert sorted(map(tuple, found)) == [("a", 1, 2), ("a", 4, 4), ("a", 6, 40), ("b", 1, 8), ("c,", 1, 1)]
