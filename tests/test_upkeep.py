"""Tests for versioned tables, deliveries and the published top-words table."""

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_corpus_df,
    get_file_mtimes,
    create_df,
    hebrew,
    read_table_rows,
    write_tables,
    yearly,
)
from wordcast.operators.influence import leave_one_out
from wordcast.plans import deliveries, deliveries_sql
from wordcast.sources import snapshots
from wordcast.sources.snapshots import Snapshot, TableSpec
from wordcast.sources.tables import read_table
from wordcast.upkeep.counts import (
    COUNTS,
    LEDGER,
    apply_deliveries,
    retract_deliveries,
    get_total_count,
)
from wordcast.upkeep.top_words import CHANGES, TOP_WORDS, update_top_words

TALLY_TABLE = TableSpec(
    "tally",
    "key string, cnt bigint, label string",
    ["key"],
    {"cnt": "sum", "label": "latest"},
)


def read_counts(snapshot):
    return {row.gram: row.cnt for row in snapshot.read(COUNTS).collect()}


def to_hebrew_keys(counts):
    return {hebrew(gram): count for gram, count in counts.items()}


def test_changes_are_visible_only_after_publish(spark, tmp_path):
    empty = Snapshot.latest(spark, str(tmp_path))
    staged = empty.upsert(
        TALLY_TABLE, create_df(spark, [("a", 1, "x")], TALLY_TABLE.schema)
    ).note(total=1)
    assert Snapshot.latest(spark, str(tmp_path)).read(TALLY_TABLE).isEmpty()

    staged.publish()
    published = Snapshot.latest(spark, str(tmp_path))
    assert_rows_equal(published.read(TALLY_TABLE), [("a", 1, "x")])
    assert (published.version, published.notes) == (1, {"total": 1})
    with pytest.raises(FileExistsError):
        empty.note(total=2).publish()


def test_tiered_compaction_preserves_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "SEGMENTS_PER_TIER", 2)
    snapshot = Snapshot.latest(spark, str(tmp_path))
    for i in range(7):
        rows = [("all", 1, f"v{i}"), (f"only{i}", i, None)]
        snapshot = snapshot.upsert(
            TALLY_TABLE, create_df(spark, rows, TALLY_TABLE.schema)
        )
    assert [segment.tier for segment in snapshot.segments["tally"]] == [2, 1, 0]
    assert_rows_equal(
        snapshot.read(TALLY_TABLE),
        [("all", 7, "v6"), *((f"only{i}", i, None) for i in range(7))],
    )


def test_apply_deliveries_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    first_delivery = yearly(("a b c", 2), delivery=1)
    second_delivery = yearly(("a b", 3), ("d", 1), delivery=2)
    combined_df = create_corpus_df(spark, first_delivery + second_delivery)
    apply_deliveries(str(tmp_path), create_corpus_df(spark, first_delivery))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Snapshot, "publish", lambda _: 1 / 0)
        apply_deliveries(str(tmp_path), combined_df)
    assert get_total_count(Snapshot.latest(spark, str(tmp_path))) == 2

    merged = apply_deliveries(str(tmp_path), combined_df)
    assert read_counts(merged) == to_hebrew_keys({"a": 5, "a b": 5, "a b c": 2, "d": 1})
    assert get_total_count(merged) == 6
    mtimes_before = get_file_mtimes(tmp_path)
    assert apply_deliveries(str(tmp_path), combined_df).version == merged.version
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_retracted_delivery_is_removed_from_counts_and_not_reapplied(spark, tmp_path):
    ngrams_df = create_corpus_df(
        spark,
        yearly(("a b c", 2), delivery=1) + yearly(("a b", 3), ("d", 1), delivery=2),
    )
    retractions_df = create_df(spark, [(2,), (2,), (9,)], "delivery_id long")
    applied = apply_deliveries(str(tmp_path), ngrams_df)
    retracted = retract_deliveries(str(tmp_path), ngrams_df, retractions_df)

    assert read_counts(retracted) == to_hebrew_keys({"a": 2, "a b": 2, "a b c": 2})
    assert get_total_count(retracted) == 2
    assert_rows_equal(retracted.read(LEDGER), [(1, False), (2, True)])
    assert (
        retract_deliveries(str(tmp_path), ngrams_df, retractions_df).version
        == retracted.version
    )
    assert apply_deliveries(str(tmp_path), ngrams_df).version == retracted.version
    assert read_counts(applied)[hebrew("d")] == 1


def test_refresh_writes_only_ranks_whose_word_changed(spark, tmp_path):
    def refresh(snapshot, *ranked_words):
        schema = "w1 string, w2 string, rank int, w3 string, p double"
        return update_top_words(
            snapshot,
            create_df(spark, [("a", "b", *row) for row in ranked_words], schema),
        )

    initial = refresh(
        Snapshot(spark, str(tmp_path)), (1, "x", 0.5), (2, "y", 0.3), (3, "z", 0.1)
    )
    refreshed = refresh(initial, (1, "x", 0.6), (2, "z", 0.2))
    assert_rows_equal(
        refreshed.read(CHANGES),
        [("a", "b", 2, "y", "z", 0.2), ("a", "b", 3, "z", None, None)],
    )
    assert_rows_equal(
        refreshed.read(TOP_WORDS), [("a", "b", 1, "x"), ("a", "b", 2, "z")]
    )


def test_delivery_that_leaves_ranking_unchanged_produces_no_changes(spark, tmp_path):
    def refresh(rows):
        data_dir = write_tables(tmp_path / f"data{len(rows)}", yearly_ngrams=rows)
        return deliveries.refresh_top_words(
            spark, data_dir, str(tmp_path / "out")
        ).select("rank", "new_w3")

    initial_rows = yearly(("a b c", 5), ("b c a", 5), delivery=1) + yearly(
        ("a b d", 50), delivery=2
    )
    expected_changes = [(1, hebrew("d")), (2, hebrew("c"))]
    assert_rows_equal(refresh(initial_rows), expected_changes)
    mtimes_before = get_file_mtimes(tmp_path / "out")
    assert_rows_equal(refresh(initial_rows), expected_changes)
    assert get_file_mtimes(tmp_path / "out") == mtimes_before
    assert_rows_equal(refresh(initial_rows + yearly(("a b d", 1), delivery=3)), [])


def test_expire_retains_segments_written_by_another_application(
    spark, tmp_path, monkeypatch
):
    df = create_df(spark, [("a", 1, "x")], TALLY_TABLE.schema)
    external = Snapshot(spark, str(tmp_path)).rewrite(TALLY_TABLE, df).publish()
    monkeypatch.setattr(snapshots, "_own_segments", {})
    latest = (
        external.rewrite(TALLY_TABLE, df).publish().rewrite(TALLY_TABLE, df).publish()
    )
    latest.expire(keep_versions=1)
    remaining_paths = {f"tally/{path.name}" for path in (tmp_path / "tally").iterdir()}
    assert remaining_paths == {
        snapshot.segments["tally"][0].path for snapshot in (external, latest)
    }


def test_leave_one_out_matches_sql_with_multiple_blocks(spark, odd_data, tmp_path):
    corpus = read_table_rows(odd_data, "yearly_ngrams") + yearly(
        ("a b c", 0), delivery=99
    )
    data_dir = write_tables(
        tmp_path, yearly_ngrams=corpus, passages=read_table_rows(odd_data, "passages")
    )
    result_df = leave_one_out(
        read_table(spark, data_dir, "yearly_ngrams"),
        read_table(spark, data_dir, "passages"),
        block_size=2,
    )
    assert_matches_sql(result_df, data_dir, deliveries_sql.DELIVERY_INFLUENCE)
