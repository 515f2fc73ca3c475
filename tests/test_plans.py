"""The physical plans keep the shape the jobs are designed for."""

from reportfold import jobs
from reportfold.plans import dedup


def _plan(df) -> str:
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_plan_is_jvm_only_and_reduces_before_shuffles(spark, data_dir):
    tables = jobs._dedup_tables(spark, f"{data_dir}/sf0.001")
    plan = _plan(dedup.run(tables, distinct_reports=False, materialize=False).unique_cases)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    # Both survivor selections cut each group to one row per task before their shuffle.
    assert plan.count("WindowGroupLimit") >= 4
    assert "Partial" in plan


def test_page_resolution_is_the_only_python(spark, data_dir):
    plan = _plan(jobs.page_archive_links(spark, f"{data_dir}/sf0.001"))
    assert "ArrowEvalPython" in plan
    parse_plan = _plan(jobs.parse_demo(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in parse_plan


def _is_broadcast_hint(df) -> bool:
    return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()


def test_broadcast_only_within_row_and_byte_bounds(spark):
    from reportfold.operators.joins import bounded_broadcast

    small = spark.createDataFrame([("a", "x" * 10), ("b", None)], "k string, v string")
    assert _is_broadcast_hint(bounded_broadcast(small))
    assert not _is_broadcast_hint(bounded_broadcast(small, max_rows=1))
    # The rows hold 1 + 10 and 1 + 0 bytes of text (NULL counts 0): 12 bytes in all.
    assert not _is_broadcast_hint(bounded_broadcast(small, max_bytes=11))
    assert _is_broadcast_hint(bounded_broadcast(small, max_bytes=12))
    empty = spark.createDataFrame([], "k string")
    assert _is_broadcast_hint(bounded_broadcast(empty))


def test_surviving_rows_move_once(spark):
    """Repeats are removed where the join with the survivors has put the rows."""
    from reportfold.operators import combine

    current = spark.createDataFrame([("1", "A"), ("1", "A"), ("2", "B")], "primaryid string, drugname string")
    legacy = spark.createDataFrame([("7", "A"), ("7", "A"), ("isr", "drugname")], "isr string, drugname string")
    kept = spark.createDataFrame([("1", None), (None, "7")], "primaryid string, isr string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = combine.surviving_distinct(current, legacy, ["primaryid", "drugname", "isr"], kept)
        assert _plan(found).count("Exchange hashpartitioning") == 4  # rows and survivors of each era
        assert sorted(map(str, map(tuple, found.collect()))) == ["('1', 'A', None)", "(None, 'A', '7')"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_stored_tables_are_columnar(spark, scratch):
    """Steps that read a stored table read only the columns they need."""
    from reportfold.session import store

    rows = store(spark.createDataFrame([("1", "A")], "caseid string, drugname_list string"))
    plan = _plan(rows.select("caseid"))
    assert "ReadSchema: struct<caseid:string>" in plan and rows.count() == 1



def test_outcome_trends_count_once(spark):
    """The rows of drugs and outcomes are counted in one aggregation, not in one more for the totals."""
    from reportfold.operators import signals

    drug = spark.createDataFrame([("1", "a"), ("2", "a")], "primaryid string, drugname string")
    outc = spark.createDataFrame([("1", "DE")], "primaryid string, outc_cod string")
    tables = {"drug": drug, "outc": outc, "drug_legacy": drug.withColumnRenamed("primaryid", "isr").limit(0),
              "outc_legacy": outc.withColumnRenamed("primaryid", "isr").limit(0)}
    kept = spark.createDataFrame([("1", None, "20240101"), ("2", None, None)], "primaryid string, isr string, fda_dt string")
    found = signals.drug_outcome_trends(tables, kept)
    assert _plan(found).count("Generate explode(found") == 1
    assert {tuple(r) for r in found.collect()} == {("A", 2024, "DE", 1, 1), ("A", None, None, 1, 1)}
