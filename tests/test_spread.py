"""How tables are dealt over tasks before they are decoded."""

from tidemark.sources.tables import ROWS_PER_TASK, spread


def test_a_table_of_few_large_splits_is_cut_by_its_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    parts = spread(spark.range(0, (cores + 3) * ROWS_PER_TASK, numPartitions=cores)).rdd.glom().map(len).collect()
    assert len(parts) == cores + 3
    assert max(parts) <= 1.1 * ROWS_PER_TASK


def test_small_tables_take_one_task_for_each_core(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(0, 100, numPartitions=1)).rdd.getNumPartitions() == cores
    assert spread(spark.range(0, 100, numPartitions=cores + 1)).rdd.getNumPartitions() == cores + 1
