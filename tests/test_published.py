"""Published tables are replaced in one step; changes between two versions; jobs that read them."""

import pytest
from pyspark.sql import functions as F

from reportfold import jobs
from reportfold.layouts import LAYOUTS
from reportfold.operators.changes import table_changes
from reportfold.sources import published


def test_a_table_is_replaced_and_open_results_stay(spark, scratch):
    place = f"{scratch}/database"
    assert published.catalog(spark, place) == {} and published.current(spark, place, "a") is None
    first = published.publish(spark, place, {"a": spark.range(3), "b": spark.range(0)}, "first")["a"]
    published.publish(spark, place, {"a": spark.range(5)}, "second")
    assert first.count() == 3 and published.current(spark, place, "a").count() == 5
    assert published.current(spark, place, "b").columns == ["id"]
    assert published.current(spark, place, "a", inputs="first") is None and published.current(spark, place, "a", inputs="second").count() == 5
    assert published.remove_superseded(spark, place) == 1 and published.remove_superseded(spark, place) == 0
    assert published.current(spark, place, "a").count() == 5


def test_a_failed_publication_changes_nothing(spark, scratch):
    place = f"{scratch}/database"
    published.publish(spark, place, {"a": spark.range(3)})
    broken = spark.range(2).select(F.raise_error(F.lit("made up for the test")).alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        published.publish(spark, place, {"a": spark.range(9), "c": broken})
    assert published.current(spark, place, "a").count() == 3 and published.current(spark, place, "c") is None


def test_two_publications_at_once_both_count(spark, scratch, monkeypatch):
    place, real, seen = f"{scratch}/database", published._editions, []
    published.publish(spark, place, {"a": spark.range(3)})

    def outdated_at_first(*args):
        seen.append(real(*args))
        return seen[-1][:-1] if len(seen) == 1 else seen[-1]

    monkeypatch.setattr(published, "_editions", outdated_at_first)
    published.publish(spark, place, {"b": spark.range(4)})
    assert set(published.catalog(spark, place)) == {"a", "b"}


def test_input_version_follows_the_files(spark, scratch):
    path = f"{scratch}/input"
    spark.range(3).write.parquet(path)
    before = published.input_version([spark.read.parquet(path)])
    assert published.input_version([spark.read.parquet(path)]) == before
    spark.range(3).write.mode("append").parquet(path)
    assert published.input_version([spark.read.parquet(path)]) != before


def test_changes_of_a_table(spark):
    schema = "k string, a string, b string"
    old = spark.createDataFrame([("same", "1", None), ("gone", "1", "2"), ("new value", "1", None), (None, None, None)], schema)
    new = spark.createDataFrame([("same", "1", None), ("new value", "1", "3"), ("added", None, None), (None, None, None)], schema)
    assert {tuple(r) for r in table_changes(old, new, "k").collect()} == {
        ("gone", "dropped", "1", "2", None, None), ("new value", "replaced", "1", None, "1", "3"), ("added", "added", None, None, None, None)}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_changes_turn_the_old_case_list_into_the_new_one(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    old = {tuple(r) for r in jobs.deduplicate_cases(spark, root).collect()}
    new = {tuple(r) for r in jobs.releases_to_unique_cases(spark, root).collect()}
    changes = jobs.unique_case_changes(spark, root).collect()
    assert changes and len({r.caseid for r in changes}) == len(changes)
    gone = {(r.caseid, r.old_primaryid, r.old_isr) for r in changes if r.change != "added"}
    come = {(r.caseid, r.new_primaryid, r.new_isr) for r in changes if r.change != "dropped"}
    assert gone <= old and not gone & new and (old - gone) | come == new


def test_normalized_tables_come_back_as_parsed(spark, data_dir):
    root = f"{data_dir}/odd"
    found = jobs.load_normalized_tables(spark, root)
    releases = jobs.route_members(spark, root).select("archive", "member", "release")
    for name, lay in LAYOUTS.items():
        parsed = getattr(jobs, f"parse_{name}")(spark, root).join(releases, ["archive", "member"]).select("release", F.array(*lay.columns).alias("fields"))
        loaded = found.where((F.col("era") == lay.era) & (F.col("entity") == lay.entity)).select("release", "fields")
        assert sorted(map(repr, loaded.collect())) == sorted(map(repr, parsed.collect())), name


def test_the_report_database(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = {r.table_name: r.rows for r in jobs.refresh_report_database(spark, root).collect()}
    assert len(rows) == 19 and rows == {r.table_name: r.rows for r in jobs.refresh_report_database(spark, root).collect()}
    loaded = spark.read.parquet(f"{root}/demo_legacy.parquet").where("isr is null or lower(isr) != 'isr'").count()
    assert rows["demo_legacy"] == loaded + jobs.parse_demo_legacy(spark, root).count()
    assert rows["rpsr"] == jobs.parse_rpsr(spark, root).count() and rows["nda"] == jobs.load_reference_data(spark, root).count()
    assert rows["unique_all_case"] == jobs.releases_to_unique_cases(spark, root).count()


def test_skipped_and_routed_members_are_all_members(spark, data_dir):
    root = f"{data_dir}/odd"
    skipped = jobs.skipped_members(spark, root).collect()
    routes = jobs.route_members(spark, root).collect()
    assert {(r.archive, r.member) for r in skipped} == {(r.archive, r.member) for r in routes if r.status == "skipped"}
    reasons = {"stat": "stat file", "dele": "deleted-case list"}
    assert all(r.reason == reasons.get(r.member.rsplit("/", 1)[-1][:4].lower(), "unknown entity") for r in skipped)


def test_surviving_report_sources(spark, data_dir):
    root = f"{data_dir}/odd"
    alive = jobs.releases_to_unique_cases(spark, root).collect()
    current = {(r.primaryid, r.caseid, r.rpsr_cod, None) for r in jobs.parse_rpsr(spark, root).collect()
               if r.primaryid is not None and r.primaryid in {a.primaryid for a in alive}}
    legacy = {(None, None, r.rpsr_cod, r.isr) for r in jobs.parse_rpsr_legacy(spark, root).collect()
              if r.isr is not None and r.isr in {a.isr for a in alive}}
    found = jobs.surviving_report_sources(spark, root).collect()
    assert {tuple(r) for r in found} == current | legacy and len(found) == len(current | legacy)
