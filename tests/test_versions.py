from logshelf.sources import versions


def test_versions_add_and_never_overwrite(spark, tmp_path):
    target = str(tmp_path / "table")
    assert versions.latest(spark, target) is None
    first = versions.write(spark.createDataFrame([(1,), (2,)], "n int"), target)
    second = versions.write(spark.createDataFrame([(3,)], "n int"), target)
    assert versions.versions(spark, target) == [0, 1]
    assert versions.latest(spark, target) == second
    assert sorted(r.n for r in spark.read.parquet(first).collect()) == [1, 2]
    assert [r.n for r in spark.read.parquet(versions.latest(spark, target)).collect()] == [3]
