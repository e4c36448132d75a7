"""Serialized lines are ten times the size of their pixel data, so they are neither cached nor sorted."""

from pixelweir.sinks.tables import get_output_folder, replace_text


def test_partitioned_text_write_avoids_sort(spark, tmp_path):
    lines_df = spark.range(9).selectExpr(
        "array('train', 'a/b', null)[id % 3] as split", "string(id) as line"
    )
    replace_text(lines_df, str(tmp_path), "lines", ["split"])
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    written_df = spark.read.text(
        get_output_folder(spark, str(tmp_path), "lines")
    ).select("split", "value")
    assert list(map(tuple, written_df.orderBy("value").collect())) == list(
        map(tuple, lines_df.collect())
    )
